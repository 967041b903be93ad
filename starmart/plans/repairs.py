"""Repair issues left by exact matching: duplicate facts, misspelled and incomplete locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import outcome_sums
from starmart.functions.text import normalize_text
from starmart.operators.components import connected_components
from starmart.operators.constraints import check_unique, require_no_violations
from starmart.operators.joins import (
    all_not_null,
    join_skew_aware,
    join_null_safe,
    lookup,
    lookup_surrogate_key,
    anti_join_null_safe,
)
from starmart.operators.upsert import alone_unless_filled
from starmart.plans.fact_writes import HISTORY_AGGREGATES
from starmart.schema import (
    FACT,
    FACT_ID,
    FACT_KEY,
    LOCATION,
    LOCATION_ARRIVALS,
    MEASURES,
    TIME,
)
from starmart.session import run_concurrently
from starmart.sources.scratch import checkpoint, materialize
from starmart.sources.warehouse import Warehouse


def merge_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Sum facts sharing all four dimension ids, keep the smallest fact id and add ``merged_rows``."""
    history_columns = [name for name in HISTORY_AGGREGATES if name in facts.columns]
    merged = facts.groupBy(*FACT_KEY, alone_unless_filled(FACT_KEY, FACT_ID)).agg(
        F.min(FACT_ID).alias(FACT_ID),
        *outcome_sums(),
        *(
            F.expr(f"{HISTORY_AGGREGATES[name]}({name}) AS {name}")
            for name in history_columns
        ),
        F.expr("count(*) AS merged_rows"),
    )
    return merged.select(FACT_ID, *FACT_KEY, *MEASURES, *history_columns, "merged_rows")


def compact_fact(warehouse: Warehouse) -> DataFrame:
    """Remap facts to their quarter's smallest time id and merge the resulting duplicates.

    The fact table is replaced only if its key is unique. Returns it with ``merged_rows``.
    """
    with warehouse.draft() as draft:
        days = draft[TIME.table].select("time_id", "quarter")
        id_mapping = lookup_surrogate_key(
            days, days.toDF("anchor_id", "quarter"), ["quarter"], "anchor_id"
        )
        joined = draft[FACT].join(id_mapping, "time_id", "left")
        compacted = materialize(
            merge_duplicate_facts(
                joined.withColumn("time_id", F.coalesce("anchor_id", "time_id"))
            )
        )
        run_concurrently(
            draft.spark,
            lambda: require_no_violations(
                {"fact key": check_unique(compacted, FACT_KEY)}
            ),
            lambda: draft.replace(FACT, compacted.drop("merged_rows")),
        )
    return compacted


def compact_appended_tables(warehouse: Warehouse) -> None:
    """Compact each table that has multiple appended folders into a single folder."""
    with warehouse.draft() as draft:
        for name, table in draft.base.tables.items():
            if len(table.folders) > 1 and not table.layout:
                draft.replace(name, draft[name])


def merge_location_spellings(warehouse: Warehouse) -> DataFrame:
    """Merge locations that differ only in case, accents or surrounding spaces into the smallest id.

    The dimension and fact table are published together. Returns one row per original location: its
    ``survivor_id``, the survivor's city and province, and the number of ``facts_moved``.
    """
    with warehouse.draft() as draft:
        locations = draft[LOCATION.table]
        fact = draft[FACT]
        id_mapping = materialize(_build_survivor_mapping(locations))
        remapped = fact.join(id_mapping, "location_id", "left").withColumn(
            "location_id", F.coalesce("survivor_id", "location_id")
        )
        run_concurrently(
            draft.spark,
            lambda: draft.replace(
                LOCATION.table,
                anti_join_null_safe(locations, id_mapping, ["location_id"]),
            ),
            lambda: draft.replace(
                FACT, merge_duplicate_facts(remapped).drop("merged_rows")
            ),
        )
        if LOCATION_ARRIVALS in draft:
            survivor_arrivals = anti_join_null_safe(
                draft[LOCATION_ARRIVALS], id_mapping, ["location_id"]
            )
            draft.replace(LOCATION_ARRIVALS, survivor_arrivals)
    fact_counts = fact.groupBy("location_id").agg(F.expr("count(*) AS facts_moved"))
    joined = locations.join(
        id_mapping.join(fact_counts, "location_id", "left"), "location_id", "left"
    )
    summary = joined.selectExpr(
        "location_id",
        "coalesce(survivor_id, location_id) AS survivor_id",
        "coalesce(facts_moved, 0) AS facts_moved",
    )
    enriched = lookup(
        summary, locations.toDF("survivor_id", *LOCATION.key), ["survivor_id"]
    )
    return enriched.select("location_id", "survivor_id", *LOCATION.key, "facts_moved")


def fill_missing_province(log: DataFrame, locations: DataFrame) -> DataFrame:
    """Return city-only attempts, filling in the province if exactly one stored province matches."""
    provinces = (
        locations.filter("province != ''")
        .groupBy("city")
        .agg(
            F.count_distinct("province").alias("candidates"),
            F.min("province").alias("only"),
        )
    )
    city_only = log.filter("NOT contains(locality, ', ')").selectExpr(
        "seq", "locality AS city"
    )
    return join_skew_aware(
        city_only, provinces, ["city"], "left", spread_by=["seq"]
    ).selectExpr(
        "seq",
        "city",
        "coalesce(candidates, 0) AS candidates",
        "IF(candidates = 1, `only`, NULL) AS province",
    )


def cluster_typos(locations: DataFrame) -> DataFrame:
    """Return each location's ``cluster_id`` and ``cluster_size``.

    A cluster is a connected component of cities in the same province, linked by edit distance 1.
    """
    nodes = checkpoint(
        locations.filter(all_not_null(LOCATION.key))
        .groupBy(*LOCATION.key)
        .agg(F.min("location_id").alias("node"))
    )
    components = connected_components(_one_edit_links(nodes))
    clustered = lookup(
        locations, nodes.join(components, "node", "left"), LOCATION.key
    ).select(
        "location_id",
        F.coalesce("component", "node", "location_id").alias("cluster_id"),
    )
    sizes = clustered.groupBy("cluster_id").agg(F.expr("count(*) AS cluster_size"))
    return lookup(clustered, sizes, ["cluster_id"])


def _build_survivor_mapping(locations: DataFrame) -> DataFrame:
    """Map each duplicate's ``location_id`` to the ``survivor_id`` it is merged into."""
    normalized = checkpoint(
        locations.withColumns({name: normalize_text(name) for name in LOCATION.key})
    )
    survivors = normalized.groupBy(*LOCATION.key).agg(
        F.min("location_id").alias("survivor_id")
    )
    matched = join_null_safe(normalized, survivors, LOCATION.key, "inner")
    return matched.filter("location_id != survivor_id").select(
        "location_id", "survivor_id"
    )


def _one_edit_links(nodes: DataFrame) -> DataFrame:
    """Return enough edges to connect all names at edit distance 1, without pairwise comparison.

    Each name is keyed by itself and by each single-character deletion variant (``stem``). Names
    that produce a variant from the same position differ by one substitution, and a name equal to
    the variant is one insertion from all of them, so an edge to a representative covers all pairs.
    A variant has at most one name per position and alphabet letter, regardless of table size.
    """
    variants = nodes.withColumn(
        "cut", F.expr("explode(sequence(0, length(city)))")
    ).selectExpr(
        "node",
        "province",
        "cut",
        "concat(left(city, cut - 1), substring(city, cut + 1)) AS stem",
    )
    variant_partition = "PARTITION BY province, stem"
    return variants.selectExpr(
        "node",
        f"""coalesce(
            min(IF(cut = 0, node, NULL)) OVER ({variant_partition}), min(node) OVER ({variant_partition}, cut)
        ) AS representative""",
    )
