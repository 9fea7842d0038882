"""Learning to rank from click data with position bias correction."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    try_divide,
)

from stallsight.operators.joins import lookup_join
from stallsight.operators.rerank import (
    MODEL_INPUTS,
    NDCG_DEPTH,
    SCORE_DECIMALS,
    discounted_gain,
    ideal_dcg,
)
from stallsight.sources import files
from stallsight.sources.sinks import current_version_path, new_version
from stallsight.workspace import materialize, materialize_with_stats

PROPENSITY_ITERATIONS = 10


def estimate_slot_propensities(
    results: DataFrame, iterations: int = PROPENSITY_ITERATIONS
) -> DataFrame:
    """Return ``impressions``, ``clicks`` and the estimated ``propensity`` for each ``slot``.

    ``results`` must be deduplicated; rows with a null ``clicked`` are ignored. The click rate is modelled as slot
    weight times listing attractiveness, and each iteration fits the attractiveness and then the weights.
    Propensities are normalised to the first slot with a click, and are null if there are no clicks.
    """
    clicks = col("clicks")
    impressions = col("impressions")
    listing_window = Window.partitionBy("product_id")
    count_exprs = count("*").alias("impressions"), count_if("clicked").alias("clicks")
    counts = materialize(
        results.dropna(subset="clicked").groupBy("product_id", "slot").agg(*count_exprs)
    )
    slots = materialize_with_stats(
        counts.groupBy("slot").agg(
            *(F.sum(name).alias(name) for name in ("impressions", "clicks"))
        )
    )
    # Listings with no clicks have zero attractiveness, so exclude them from the iterations.
    clicked = materialize(
        counts.withColumn("clicks", F.sum("clicks").over(listing_window)).filter(
            clicks > 0
        )
    )

    weights = slots.select("slot", lit(1.0).alias("weight"))
    for _ in range(iterations):
        attractiveness = _safe_divide(
            clicks, F.sum(impressions * col("weight")).over(listing_window)
        )
        expected = lookup_join(clicked, weights, ["slot"]).select(
            "slot", (impressions * attractiveness).alias("expected")
        )
        by_slot = expected.unionByName(slots.frame, allowMissingColumns=True).groupBy(
            "slot"
        )
        weights = replace(
            weights,
            frame=by_slot.agg(
                _safe_divide(F.sum("clicks"), F.sum("expected")).alias("weight")
            ),
        )

    fitted = materialize(lookup_join(slots.frame, weights, ["slot"]))
    base_weight = fitted.filter(clicks > 0).select(min_by("weight", "slot")).scalar()
    return fitted.select(
        "slot",
        "impressions",
        "clicks",
        (col("weight") / base_weight).alias("propensity"),
    )


@dataclass(frozen=True)
class PairwiseRanker:
    """Linear ranking model over ``MODEL_INPUTS``, with the ``propensities`` used to weight its training clicks."""

    coefficients: dict[str, float]
    propensities: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, propensities: DataFrame, reg_param: float = 0.001
    ) -> PairwiseRanker:
        """Fit by least squares, targeting a margin of 1 between the clicked and unclicked results of each request.

        Pairs are weighted by the click's inverse propensity (Joachims et al., 2017). Pairwise sums are derived from
        per-request sums over clicked and unclicked rows (Pahikkala et al., 2009), so pairs are never materialised.
        """
        propensities = materialize_with_stats(propensities)
        training_df = lookup_join(
            examples.dropna(subset="clicked"),
            propensities.select("slot", "propensity"),
            ["slot"],
        )
        features = ["1D", *(f"({expr})" for expr in MODEL_INPUTS.values())]
        index_pairs = list(combinations_with_replacement(range(len(features)), 2))
        weight_exprs = {
            "up": "if(clicked, 1 / propensity, 0D)",
            "down": "if(clicked, 0D, 1D)",
        }
        moments = (
            F.expr(f"sum({weight} * {features[i]} * {features[j]}) as {side}_{i}_{j}")
            for side, weight in weight_exprs.items()
            for i, j in index_pairs
        )

        def build_pairwise_sum(i: int, j: int) -> str:
            if i == 0:
                return f"sum(up_0_{j} * down_0_0 - up_0_0 * down_0_{j})"
            squares = f"up_{i}_{j} * down_0_0 + up_0_0 * down_{i}_{j}"
            return f"sum({squares} - up_0_{i} * down_0_{j} - up_0_{j} * down_0_{i})"

        request_moments = training_df.groupBy("request_id").agg(*moments)
        total_weight, *sums = request_moments.selectExpr(
            "sum(up_0_0 * down_0_0)",
            *(build_pairwise_sum(i, j) for i, j in index_pairs),
        ).first()
        means = np.zeros((len(features), len(features)))
        for (i, j), value in zip(index_pairs, sums):
            means[i, j] = means[j, i] = value / total_weight if total_weight else 0
        gram_matrix = means[1:, 1:]
        coefficients = np.linalg.solve(
            gram_matrix + reg_param * np.diag(gram_matrix.diagonal() + reg_param),
            means[0, 1:],
        )
        return cls(dict(zip(MODEL_INPUTS, coefficients.tolist())), propensities.frame)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column; higher scores rank first."""
        raw_score = sum(
            F.expr(MODEL_INPUTS[name]) * coefficient
            for name, coefficient in self.coefficients.items()
        )
        return df.withColumn("score", F.round(raw_score, SCORE_DECIMALS))

    def save(self, path: str) -> None:
        """Save the coefficients and propensities as a single version."""
        spark = self.propensities.sparkSession
        with new_version(spark, path) as version_dir:
            self.propensities.write.parquet(f"{version_dir}/propensities")
            files.write_bytes(
                spark,
                f"{version_dir}/coefficients.json",
                json.dumps(self.coefficients, indent=2).encode(),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PairwiseRanker:
        """Load a ranker written by ``save``."""
        version_dir = current_version_path(spark, path)
        schema = "slot int, impressions bigint, clicks bigint, propensity double"
        coefficients = json.loads(
            files.read_bytes(spark, f"{version_dir}/coefficients.json")
        )
        return cls(
            coefficients,
            spark.read.schema(schema).parquet(f"{version_dir}/propensities"),
        )


def compare_rankings(scored: DataFrame, depth: int = NDCG_DEPTH) -> DataFrame:
    """Return the reranked slots (``new_order``) and the old and new NDCG per request and ``endpoint`` with a click.

    Slots are sorted by ``score`` descending with nulls last. Ties are broken by ascending slot.
    """
    clicked, score = col("clicked"), col("score")
    sort_key = struct(score.isNull(), -score, "slot", "clicked")
    pages = scored.groupBy("request_id", "endpoint").agg(
        sort_array(collect_list(sort_key)).alias("page"),
        count_if(clicked).alias("clicks"),
        F.sum(discounted_gain(col("slot"), clicked, depth)).alias("gain"),
    )
    gains = transform(
        F.slice("page", 1, depth),
        lambda result, i: discounted_gain(i + 1, result["clicked"], depth),
    )
    new_dcg = aggregate(gains, lit(0.0), lambda acc, gain: acc + gain)
    idcg = ideal_dcg("clicks", depth)
    return pages.filter(col("clicks") > 0).select(
        "request_id",
        "endpoint",
        col("page.slot").alias("new_order"),
        (col("gain") / idcg).alias("shown_ndcg"),
        (new_dcg / idcg).alias("new_ndcg"),
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
