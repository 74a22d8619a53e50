"""A naive Bayes classifier that stores its model as a DataFrame.

People are a title's most predictive features, and their cardinality grows with the catalogue. An
in-memory model would have to hash them into too few buckets, so this one is trained with an
aggregation and scored with a join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log,
    log1p,
    struct,
    xxhash64,
)

from reelmart.functions.aggregates import leader
from reelmart.operators.skew import skew_join
from reelmart.sources.scratch import materialize

# Drop tokens whose label distribution has a KL divergence from the prior below this threshold, in nats.
MIN_INFORMATION = 0.1


@dataclass(frozen=True)
class TableNaiveBayes:
    """A fitted model with each token's weights for its observed labels (``evidence``) and a fallback label."""

    evidence: DataFrame
    commonest_label: str | None
    commonest_share: float | None

    @classmethod
    def fit(cls, train_df: DataFrame, smoothing: float = 3.0) -> "TableNaiveBayes":
        """Fit on ``label`` and ``tokens``, adding ``smoothing`` pseudo-counts per token in proportion to the priors."""
        label_counts = train_df.groupBy("label").agg(count("*").alias("n_label"))
        totals = label_counts.agg(
            F.sum("n_label"), F.max("n_label"), leader("label", "n_label")
        )
        n_rows, n_majority, majority_label = totals.first()
        priors = label_counts.select(
            "label", (col("n_label") / lit(n_rows)).alias("prior")
        )
        token_label_counts = materialize(
            _explode_token_hashes(train_df, "label").groupBy("token", "label").count()
        )

        # Each window partition has at most one row per label, so frequent tokens do not cause skew.
        label_prob = col("count") / F.sum("count").over(Window.partitionBy("token"))
        weight = log1p(col("count") / (smoothing * col("prior")))
        evidence = (
            skew_join(token_label_counts, priors, "label")
            .withColumn("information", label_prob * log(label_prob / col("prior")))
            .groupBy("token")
            .agg(
                F.sum("information").alias("information"),
                collect_list(struct("label", "prior", weight.alias("weight"))).alias(
                    "evidence"
                ),
            )
            .where(col("information") >= MIN_INFORMATION)
        )
        return cls(
            materialize(evidence.drop("information")),
            majority_label,
            n_majority / n_rows if n_rows else None,
        )

    def predict(self, df: DataFrame, id_column: str) -> DataFrame:
        """Add a ``prediction`` column with the most likely label for each row's ``tokens``."""
        scores = (
            skew_join(_explode_token_hashes(df, id_column), self.evidence, "token")
            .select(id_column, inline("evidence"))
            .groupBy(id_column, "label")
            .agg((log(F.max("prior")) + F.sum("weight")).alias("score"))
            .where(col("score") >= log(lit(self.commonest_share)))
        )
        # Compare in single precision so rounding differences from summation order do not break ties.
        best_labels = scores.groupBy(id_column).agg(
            leader("label", col("score").cast("float")).alias("best")
        )
        prediction = coalesce("best", lit(self.commonest_label))
        return (
            df.join(best_labels, id_column, "left")
            .withColumn("prediction", prediction)
            .drop("best")
        )


def _explode_token_hashes(df: DataFrame, column: str) -> DataFrame:
    return df.select(column, explode("tokens").alias("token")).withColumn(
        "token", xxhash64("token")
    )
