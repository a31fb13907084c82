"""The model DAG: each model's dependencies, layer and storage layout."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from adtally.models import attribution, prep, reconciliation, report, spend, touches
from adtally.operators.dedup import Precedence
from adtally.operators.stacking import with_shuffle_reuse
from adtally.settings import DEFAULTS, Settings
from adtally.sources import feeds
from adtally.sources.tables import Sources
from adtally.storage.table import UNPARTITIONED, Layout

PREP = "prep"
INTERMEDIATE = "intermediate"
MART = "mart"
REPORT = "marketing_performance_daily"
PLATFORM_SPEND_MODELS = ("meta_spend_clean", "google_spend_clean", "tiktok_spend_usd")

# Kept in materialized models to rank their rows against later loads, but hidden from consumers.
RANKING_COLUMNS = ("load_date", "load_epoch", "raw_campaign_id", "install_event_id")


@dataclass(frozen=True)
class Choice:
    """How a model deduplicates to one row per key. Keys with a single row need no ranking.

    Attributes:
        key: The key columns, which have the same names in the input and in the model.
        versions: The model's transform without deduplication, returning all candidate rows.
    """

    key: tuple[str, ...]
    versions: Callable[..., DataFrame]


@dataclass(frozen=True)
class Model:
    """The definition of a model in the DAG.

    Attributes:
        transform: The function that computes the model and provides its name.
        layer: The layer in which the model is published.
        inputs: The sources and models passed to ``transform``, in order.
        setting: The :class:`Settings` field passed to ``transform`` by keyword, if any.
        layout: The storage layout; partitioned by spend date by default.
        precedence: For a clean feed, the rule that selects which version of a record to keep.
        choice: For a large model that keeps one input row per key, its deduplication spec.
        flatten: For a clean feed whose columns are renamed before ranking, the renaming step.
    """

    transform: Callable[..., DataFrame]
    layer: str
    inputs: tuple[str, ...]
    setting: str | None = None
    layout: Layout = Layout("spend_date")
    precedence: Precedence | None = None
    choice: Choice | None = None
    flatten: Callable[[DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        """The model name, which is also its table name."""
        return self.transform.__name__

    def compute(self, inputs: Sequence[DataFrame], settings: Settings) -> DataFrame:
        """Apply the transform to the given inputs, keeping the ranking columns."""
        return self.transform(*inputs, **self._options(settings))

    def versions(self, df: DataFrame, settings: Settings) -> DataFrame:
        """Return all deduplication candidates in the model's schema. Requires ``choice``."""
        return self.choice.versions(df, **self._options(settings))

    def _options(self, settings: Settings) -> dict[str, str]:
        return {self.setting: getattr(settings, self.setting)} if self.setting else {}

    def publish(self, df: DataFrame) -> DataFrame:
        """Drop the ranking columns, register the temp view ``<layer>_<name>`` and return it."""
        published_df = df.drop(*RANKING_COLUMNS)
        published_df.createOrReplaceTempView(f"{self.layer}_{self.name}")
        return published_df


# Topological order: every model comes after its inputs.
_MODELS_IN_BUILD_ORDER = (
    Model(
        prep.events_clean,
        PREP,
        (feeds.EVENTS.name,),
        setting="zone",
        layout=Layout("event_date", day_of="event_at_local", cluster_by=("user_id",)),
        precedence=prep.EVENT_PRECEDENCE,
        choice=Choice(prep.EVENT_PRECEDENCE.key, prep.event_versions),
    ),
    Model(
        prep.billing_clean,
        PREP,
        (feeds.BILLING.name,),
        setting="zone",
        layout=Layout(
            "transaction_date", day_of="created_at_local", cluster_by=("user_id",)
        ),
        precedence=prep.BILLING_PRECEDENCE,
        choice=Choice(prep.BILLING_PRECEDENCE.key, prep.billing_versions),
    ),
    Model(
        prep.meta_spend_clean,
        PREP,
        (feeds.META.name,),
        precedence=prep.META_PRECEDENCE,
        flatten=prep.meta_versions,
    ),
    Model(
        prep.google_spend_clean,
        PREP,
        (feeds.GOOGLE.name,),
        precedence=prep.GOOGLE_PRECEDENCE,
        flatten=prep.google_versions,
    ),
    Model(
        prep.tiktok_spend_clean,
        PREP,
        (feeds.TIKTOK.name,),
        setting="zone",
        layout=Layout("spend_date", day_of="stat_hour_local"),
        precedence=prep.TIKTOK_PRECEDENCE,
        choice=Choice(prep.TIKTOK_PRECEDENCE.key, prep.tiktok_versions),
    ),
    Model(
        prep.forex_rates_clean,
        PREP,
        (feeds.FOREX.name,),
        layout=Layout("rate_date"),
        precedence=prep.RATE_PRECEDENCE,
    ),
    Model(
        prep.platform_totals_clean,
        PREP,
        (feeds.TOTALS.name,),
        precedence=prep.TOTALS_PRECEDENCE,
        flatten=prep.platform_total_versions,
    ),
    Model(prep.tiktok_spend_daily, PREP, ("tiktok_spend_clean",)),
    Model(
        touches.first_touch,
        INTERMEDIATE,
        ("events_clean",),
        layout=Layout("install_date", day_of="first_install_at_local"),
        choice=Choice(("user_id",), touches.all_touches),
    ),
    Model(
        spend.tiktok_spend_usd,
        INTERMEDIATE,
        ("tiktok_spend_daily", "forex_rates_clean"),
        setting="currency",
    ),
    Model(
        spend.spend_daily,
        INTERMEDIATE,
        (*PLATFORM_SPEND_MODELS, feeds.ACCOUNT_MAP),
        layout=Layout("spend_date", cluster_by=("campaign_id",)),
    ),
    Model(
        attribution.events_daily,
        INTERMEDIATE,
        ("events_clean", "first_touch"),
        layout=Layout("event_date"),
    ),
    Model(
        attribution.revenue_daily,
        INTERMEDIATE,
        ("billing_clean", "first_touch"),
        layout=Layout("transaction_date"),
    ),
    Model(
        spend.campaign_channel_map, INTERMEDIATE, ("spend_daily",), layout=UNPARTITIONED
    ),
    Model(
        reconciliation.spend_reconciliation,
        INTERMEDIATE,
        ("spend_daily", "platform_totals_clean"),
    ),
    Model(
        report.marketing_performance_daily,
        MART,
        ("spend_daily", "events_daily", "revenue_daily", "campaign_channel_map"),
        layout=Layout("date", cluster_by=("campaign_id",)),
    ),
)
MODELS = {model.name: model for model in _MODELS_IN_BUILD_ORDER}
CLEAN_MODEL_BY_SOURCE = {
    model.inputs[0]: model for model in _MODELS_IN_BUILD_ORDER if model.precedence
}


def downstream_of(selection: Collection[str]) -> list[str]:
    """Return the selected models and all models downstream of the selection, in build order.

    The selection may contain source, model or layer names.
    """
    valid_names = {
        *MODELS,
        *feeds.FEEDS_BY_NAME,
        feeds.ACCOUNT_MAP,
        PREP,
        INTERMEDIATE,
        MART,
    }
    if unknown := set(selection) - valid_names:
        raise ValueError(f"not a source, model or layer: {', '.join(sorted(unknown))}")
    affected = set(selection)
    for model in MODELS.values():
        if model.layer in selection or affected.intersection(model.inputs):
            affected.add(model.name)
    return [name for name in MODELS if name in affected]


def upstream_of(targets: Collection[str]) -> list[str]:
    """Return the target models and all their upstream models, in build order."""
    required = set(targets)
    for model in reversed(MODELS.values()):
        if model.name in required:
            required.update(model.inputs)
    return [name for name in MODELS if name in required]


class ModelLookup(Protocol):
    """Looks up models and sources by name, whether computed on demand or materialized."""

    def __getitem__(self, name: str) -> DataFrame: ...


class Models:
    """Provides models and sources by name as lazy DataFrames. Nothing is materialized."""

    def __init__(self, sources: Sources, settings: Settings = DEFAULTS):
        self.sources = sources
        self.settings = settings
        self._composed: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        *,
        lineage: bool = False,
    ) -> Self:
        """Build the models from a directory of Parquet tables.

        ``data_source`` is blank unless ``lineage`` is set.
        """
        sources = Sources.from_parquet(spark, data_dir)
        return cls(sources if lineage else sources.without_lineage(), settings)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self.sources[name]
        return self.for_storage(name).drop(*RANKING_COLUMNS)

    def pick(self, *names: str) -> list[DataFrame]:
        """Return the named models or sources, in order."""
        return [self[name] for name in names]

    def for_storage(self, name: str) -> DataFrame:
        """Return a model with the ranking columns that are kept when it is materialized."""
        if name not in self._composed:
            model = MODELS[name]
            inputs = self.report_inputs if name == REPORT else self.pick(*model.inputs)
            self._composed[name] = model.compute(inputs, self.settings)
        return self._composed[name]

    def publish(self) -> None:
        """Register every model as a lazy temp view named ``<layer>_<name>``."""
        for model in MODELS.values():
            model.publish(self[model.name])

    def share(self, name: str) -> Self:
        """Enable shuffle reuse across all later uses of a model within one query plan."""
        self._composed[name] = with_shuffle_reuse(self.for_storage(name))
        return self

    def sharing_all(self) -> Self:
        """Enable shuffle reuse for every model, so a query plan deduplicates each feed once."""
        for name in MODELS:
            self.share(name)
        return self

    @cached_property
    def report_inputs(self) -> report.ReportInputs:
        """The lazy report's inputs. A plan using both them and the report computes them once."""
        return report.build_report_inputs(
            *self.pick("spend_daily", "events_clean", "billing_clean", "first_touch")
        )
