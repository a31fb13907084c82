"""Default configuration for corpus preparation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from adtally.llm.mixing import MixtureLevel, Mixture
from adtally.llm.pieces import resolve_tokenizer_path

TOKENIZER = "piece_bpe_32k.model"

# Sources in each curated domain. Unlisted sources, including new ones, default to the web domain.
CURATED_DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8"),
    "encyclopedia": ("src9", "src10"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.25, "news": 0.15, "encyclopedia": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02


def tokenizer_path(directory: str | None = None) -> str:
    """Return the default tokenizer's path in ``directory``, which defaults to TOKENIZER_DIR."""
    return resolve_tokenizer_path(TOKENIZER, directory)


def domain() -> Column:
    """Return a column expression that maps a document's ``source`` to its domain."""
    curated = (
        when(col("source").isin(*sources), name)
        for name, sources in CURATED_DOMAINS.items()
    )
    return coalesce(*curated, lit("web"))


def training_mixture() -> Mixture:
    """Return the default training mixture, with a token budget of 70% of the corpus.

    Sources are weighted equally within each language.
    """
    levels = (
        MixtureLevel(domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    )
    return Mixture(levels, share=0.7, max_epochs=2)
