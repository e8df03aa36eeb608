"""Theme tokens, stored as an ordered mapping for each variant (such as light and dark)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import text
from tallyhouse.functions.lists import concat_lists
from tallyhouse.operators.overlay import resolve_overrides
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import checkpoint_with_metrics


@dataclass(frozen=True)
class Theme:
    """Lookup of theme tokens by variant.

    `rows` holds each `variant` with its `tokens` as (key, value) structs in replacement order.
    `variants` is an array of the variant names.
    """

    rows: DataFrame
    variants: Column

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Theme":
        entries = F.sort_array(
            F.collect_list(F.struct("ordinal", F.col("token").alias("key"), "value"))
        )
        tokens = F.transform(entries, lambda entry: entry.dropFields("ordinal")).alias(
            "tokens"
        )
        tokens_by_variant = (
            read_input(spark, data_dir, "theme_tokens").groupBy("variant").agg(tokens)
        )
        df, metrics = checkpoint_with_metrics(
            tokens_by_variant, variants=F.collect_set("variant")
        )
        return cls(df, F.lit(sorted(metrics["variants"])).cast("array<string>"))

    def attach(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Left join `tokens` on `variant`; unknown variants get an empty array. `like` is passed to `skew_join`."""
        joined = skew_join(df, self.rows, ["variant"], "left", like=like)
        return joined.withColumn("tokens", concat_lists(F.col("tokens")))


def replace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per template and variant, with `__TOKEN__` placeholders replaced by the variant's values."""
    theme = Theme.read(spark, data_dir)
    templates = read_input(spark, data_dir, "asset_templates")
    with_tokens = theme.attach(
        templates.select(
            "template_id", "template", F.explode(theme.variants).alias("variant")
        )
    )
    rendered = text.replace_tokens(F.col("template"), F.col("tokens")).alias("painted")
    return with_tokens.select("template_id", "variant", rendered)


def overlay_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page's tokens per variant, labelling each as a theme default, page override or page addition.

    Only page-level entries are grouped; defaults that are not overridden are exploded directly from each row.
    """
    theme = Theme.read(spark, data_dir)
    specs = read_input(spark, data_dir, "page_specs")
    palettes = theme.attach(
        specs.select("spec_id", "palette", F.explode(theme.variants).alias("variant"))
    )
    palettes = palettes.withColumn("entries", extract_palette_entries(F.col("variant")))
    defaults = (
        palettes.select(
            "spec_id",
            "variant",
            F.col("entries.key").alias("set_keys"),
            F.inline("tokens"),
        )
        .where(~F.array_contains("set_keys", F.col("key")))
        .select("spec_id", "variant", "key", "value", F.lit("default").alias("origin"))
    )
    origin = F.when(
        F.array_contains("tokens.key", F.col("entry.key")), "override"
    ).otherwise("added")
    exploded = palettes.select("*", F.posexplode("entries").alias("position", "entry"))
    entries = exploded.select(
        "spec_id", "variant", "position", "entry.*", origin.alias("origin")
    )
    page_tokens = resolve_overrides(
        entries, ["spec_id", "variant", "key"], "position"
    ).drop("overridden")
    return defaults.unionByName(page_tokens).withColumnRenamed("key", "token")


def extract_palette_entries(variant: Column) -> Column:
    """Return a spec's `palette` entries for one variant as ordered (key, value) structs with lowercase keys.

    Entries with a null key or value are dropped.
    """
    valid_entries = F.filter(
        concat_lists(F.col("palette")),
        lambda entry: (entry["variant"] == variant)
        & entry["key"].isNotNull()
        & entry["value"].isNotNull(),
    )
    return F.transform(
        valid_entries,
        lambda entry: entry.withField("key", F.lower(entry["key"])).dropFields(
            "variant"
        ),
    )
