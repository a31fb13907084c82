"""Compression-based language identification.

Each text is assigned the language whose dictionary gives the smallest compressed size.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from adtally.llm.arrays import (
    PackedBytes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from adtally.llm.batches import make_struct_array, make_text_udf
from adtally.llm.corpus import with_struct_fields, deduplicate_within_partitions

UNDETERMINED = "und"
MIN_MARGIN = 0.03

_LETTER = r"\p{L}"
_COMPRESSION_LEVEL = 6
# Larger blocks would compress against their own earlier content more than against the dictionary.
_BLOCK_BYTES = 2048
# Zstandard stores barely compressible blocks raw, regardless of the dictionary. Zero padding makes
# every block compressible enough to avoid this.
_PADDING = bytes(32)


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content Zstandard dictionary (a sample of lowercased text) per language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        excerpts: int = 128,
        excerpt_chars: int = 512,
        max_languages: int = 500,
    ) -> Self:
        """Fit on ``text`` and ``lang``, ignoring null languages and excerpts without letters.

        The sample size is bounded: each language contributes one excerpt from each of at most
        ``excerpts`` distinct texts, sampled by hash. Raise ``ValueError`` if there are more than
        ``max_languages`` languages.
        """
        text_hash = xxhash64("text")
        start = (
            pmod(text_hash, greatest(length("text") - excerpt_chars, lit(0)) + 1) + 1
        )
        excerpt = make_valid_utf8(substring("text", start.cast("int"), excerpt_chars))
        candidates = (
            labelled_docs.where("lang IS NOT NULL")
            .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
            .where(col("excerpt").rlike(_LETTER))
            .withColumn("copy", xxhash64("lang", "draw"))
        )
        # Each task shuffles only its top-ranked rows. Deduplicate first, because duplicates share a
        # rank and would all be shuffled.
        rank = dense_rank().over(Window.partitionBy("lang").orderBy("draw"))
        ranked = deduplicate_within_partitions(candidates, "copy").withColumn(
            "place", rank
        )
        sampled = ranked.where(col("place") <= excerpts).distinct()
        samples = defaultdict(list)
        for row in sorted(sampled.limit(excerpts * max_languages + 1).collect()):
            samples[row.lang].append(row.excerpt)
        if len(samples) > max_languages:
            raise ValueError(f"there are more than {max_languages} languages")
        return cls(
            {lang: "\n".join(texts).lower().encode() for lang, texts in samples.items()}
        )

    def compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return the compressed size in bytes of each full text (row) per language (column)."""
        lowercased = PackedBytes.of(pc.utf8_lower(texts))
        block_counts = -(-lowercased.sizes // _BLOCK_BYTES)
        starts = (
            lowercased.offsets[segment_ids(block_counts)]
            + concat_ranges(0, block_counts) * _BLOCK_BYTES
        )
        raw_blocks = PackedBytes(
            lowercased.data, np.append(starts, len(lowercased.data))
        ).to_arrow()
        blocks = [b" %b %b" % (block, _PADDING) for block in raw_blocks.to_pylist()]
        sizes = np.zeros((len(texts), len(self.dictionaries)))
        for lang_idx, content in enumerate(self.dictionaries.values()):
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
            compress = zstandard.ZstdCompressor(
                level=_COMPRESSION_LEVEL, dict_data=dictionary
            ).compress
            block_sizes = np.fromiter(
                map(len, map(compress, blocks)), np.int64, len(blocks)
            )
            sizes[:, lang_idx] = segment_sums(
                block_sizes, sizes_to_offsets(block_counts)
            )
        return sizes


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, computed from ``text`` without a shuffle.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken by name.
    ``score`` is its margin: the fraction of bytes saved relative to the second-best language, or 1
    if there is only one language. Predictions with a margin below ``min_margin`` are rejected.
    Texts that are null or have no letters are labelled ``und``, scored 0 and rejected, as are all
    texts if the model has no languages.
    """
    languages = np.array([*model.dictionaries, UNDETERMINED])

    def classify(texts: pa.Array) -> pa.Array:
        sizes = np.pad(
            model.compressed_sizes(texts), ((0, 0), (0, 2)), constant_values=np.inf
        )
        best, second_best = np.sort(sizes)[:, :2].T
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & np.isfinite(best)
        margin = 1 - np.divide(
            best, second_best, out=np.ones(len(texts)), where=is_classifiable
        )
        return make_struct_array(
            lang_pred=pa.array(
                languages[np.where(is_classifiable, sizes.argmin(axis=1), -1)],
                pa.string(),
            ),
            score=margin,
            rejected=~is_classifiable | (margin < min_margin),
        )

    return_schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs, make_text_udf(classify, return_schema, 2**22)("text")
    )
