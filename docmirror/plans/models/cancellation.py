"""Predict order cancellation probability with logistic regression.

Features use only what is known when an order is placed: basket size and value, whether it was
placed at night, and the customer's cancellation rate in the training period.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from docmirror.functions.times import timestamp_literal
from docmirror.operators.nesting import join_lines_to_products, with_line_totals
from docmirror.operators.skew import skew_join
from docmirror.operators.staging import new_scratch_path, stage
from docmirror.schemas import CANCELLED, COMPLETED
from docmirror.sources.tables import read_tables

SCORE_FROM = datetime(2025, 4, 1)

_FEATURES = {
    "small_basket_lines": "least(line_count, 6)",
    "log_lines": "log1p(line_count)",
    "log_value": "log1p(greatest(double(order_value), 0))",
    "at_night": "int(hour(created_at) < 6)",
    # Per-customer rates, smoothed towards zero for customers with few orders.
    "cancelled_share": "past_cancelled / (past_orders + 5)",
    "completed_share": "(past_orders - past_cancelled) / (past_orders + 5)",
}


def build_labelled_orders(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders with their basket totals and ``label`` (1 cancelled, 0 completed, else null).

    Orders with a null ``created_at`` are excluded.
    """
    orders_with_totals = with_line_totals(
        orders.filter("created_at IS NOT NULL"), join_lines_to_products(lines, products)
    )
    return orders_with_totals.selectExpr(
        "id AS order_id",
        "customer_id",
        "created_at",
        "line_count",
        "order_value",
        f"CASE status WHEN '{CANCELLED}' THEN 1 WHEN '{COMPLETED}' THEN 0 END AS label",
    )


@dataclass(frozen=True)
class CancellationModel:
    """A fitted regression pipeline and the customer history it needs, saved in one directory."""

    regression: PipelineModel
    records: DataFrame

    @classmethod
    def train(cls, training_orders: DataFrame, model_dir: str) -> "CancellationModel":
        """Fit on labelled ``training_orders`` and save to ``model_dir``, which must be new."""
        by_customer = training_orders.filter("customer_id IS NOT NULL").groupBy(
            "customer_id"
        )
        by_customer.agg(
            count("*").alias("past_orders"), F.sum("label").alias("past_cancelled")
        ).write.parquet(f"{model_dir}/customer_records")
        customer_history = training_orders.sparkSession.read.parquet(
            f"{model_dir}/customer_records"
        )

        # Exclude each order from its own customer's history to prevent target leakage.
        own_contributions = {"past_orders": lit(1), "past_cancelled": col("label")}
        leave_one_out = _with_customer_history(
            training_orders, customer_history
        ).withColumns(
            {
                name: col(name) - contribution
                for name, contribution in own_contributions.items()
            }
        )
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        pipeline = Pipeline(
            stages=[assembler, LogisticRegression(regParam=0.01, tol=1e-4)]
        )
        regression = pipeline.fit(_with_features(leave_one_out))
        regression.write().save(f"{model_dir}/regression")
        return cls(regression, customer_history)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CancellationModel":
        regression = PipelineModel.load(f"{model_dir}/regression")
        return cls(regression, spark.read.parquet(f"{model_dir}/customer_records"))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``score``, the cancellation probability, to rows from ``build_labelled_orders``."""
        features = _with_features(_with_customer_history(orders, self.records))
        # Round to six decimals to remove floating-point noise caused by task completion order.
        probability = F.round(vector_to_array(col("probability"))[1], 6)
        return self.regression.transform(features).select(
            *orders.columns, probability.alias("score")
        )


def predict_order_cancellation(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    start: datetime = SCORE_FROM,
) -> DataFrame:
    """Train a cancellation model on orders created before ``start`` and score the later ones.

    The model is saved to ``target``. If the training data lacks either class, no model is
    fitted and every order gets the Laplace-smoothed cancellation rate.
    """
    tables = read_tables(
        spark, data_dir, "shop_orders", "shop_order_products", "shop_products"
    )
    orders = stage(build_labelled_orders(*tables))
    is_training = col("created_at") < timestamp_literal(start)
    training_orders = orders.filter(is_training & isnotnull("label"))
    scoring_orders = orders.filter(~is_training)
    training_count, cancelled_count = training_orders.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < cancelled_count < training_count:
        model = CancellationModel.train(
            training_orders, target or new_scratch_path(spark, "model")
        )
        predictions = model.score(scoring_orders)
    else:
        predictions = scoring_orders.withColumn(
            "score", lit((cancelled_count + 1) / (training_count + 2))
        )
    return predictions.select("order_id", "label", "line_count", "score")


def _with_customer_history(orders: DataFrame, customer_history: DataFrame) -> DataFrame:
    return skew_join(orders, customer_history, "customer_id", "left", spread="order_id")


def _with_features(orders: DataFrame) -> DataFrame:
    imputed_orders = orders.fillna(0, subset=["past_orders", "past_cancelled"])
    return imputed_orders.withColumns(
        {name: expr(expression) for name, expression in _FEATURES.items()}
    )
