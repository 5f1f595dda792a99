"""A rating model for customers who haven't rated anything yet.

A rating is predicted as the product of a customer vector and a product vector.
The first two numbers hold the general level: that of the product and its line, and that
of the customer's country, city and credit limit.  The others hold how much a
country likes each group of product lines.  All of them are means of what the earlier
ones leave unexplained, drawn towards zero where few ratings support them.

Fitting is a row of grouped aggregations; each table of means is written before the next
one is fitted, and together they are the saved model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.recommend import credit_stats, held_out, scaled_credit

SIZE = 32
GROUPS = SIZE - 2
# Tables of means in the order of fitting: their keys, and how many ratings of nothing special each mean is mixed with.
MEANS = {"lines": (["line"], 5), "products": (["productCode"], 25), "countries": (["land"], 25),
         "cities": (["land", "town"], 25), "tastes": (["land", "line_group"], 25)}


def _keyed(df: DataFrame) -> DataFrame:
    """Adds the keys of the tables for which ``df`` has the columns; nulls are a value of their own."""
    text = lambda c: F.coalesce(c, F.lit(""))
    if "productLine" in df.columns:
        df = df.withColumns({"line": text("productLine"), "line_group": F.pmod(F.crc32(text("productLine")), F.lit(GROUPS)).cast("int")})
    return df.withColumns({"land": F.lower(F.trim(text("country"))), "town": text("city")}) if "country" in df.columns else df


class RatingModel:
    """The model saved at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = {name: spark.read.parquet(f"{path}/{name}") for name in MEANS}
        self.level = spark.read.parquet(f"{path}/level").first()

    def _mean(self, df: DataFrame, *names: str) -> tuple[DataFrame, Column]:
        for name in names:
            df = df.join(self.tables[name].withColumnRenamed("mean", f"_{name}"), MEANS[name][0], "left")
        return df, sum(F.coalesce(f"_{name}", F.lit(0.0)) for name in names)

    def products(self, df: DataFrame) -> DataFrame:
        """``df`` (productCode, productLine) with ``product_vector``."""
        rows, mean = self._mean(_keyed(df), "lines", "products")
        group = F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), lambda i: (i == F.col("line_group")).cast("double"))
        vector = F.concat(F.array(mean + (self.level["mean"] or 0.0), F.lit(1.0)), group)
        return rows.select(*df.columns, vector.alias("product_vector"))

    def customers(self, df: DataFrame) -> DataFrame:
        """``df`` (country, city, creditLimit) with ``customer_vector``."""
        rows, mean = self._mean(_keyed(df), "countries", "cities")
        tastes = self.tables["tastes"].groupBy("land").agg(F.map_from_entries(F.collect_list(F.struct("line_group", "mean"))).alias("_tastes"))
        taste = F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), lambda i: F.coalesce(F.col("_tastes")[i], F.lit(0.0)))
        credit = scaled_credit(F.col("creditLimit"), self.level["credit_mean"], self.level["credit_sd"]) * self.level["credit_slope"]
        return (rows.join(tastes, "land", "left")
                .select(*df.columns, F.concat(F.array(F.lit(1.0), mean + credit), taste).alias("customer_vector")))


def fit(ratings: DataFrame, path: str) -> RatingModel:
    """Fit on ``ratings``, rows of the training table with a rating, and save the model at ``path``."""
    spark = ratings.sparkSession
    mean = ratings.agg(F.avg("productRating")).first()[0]
    rows = _keyed(ratings).withColumn("left", F.col("productRating") - F.lit(mean))
    for name, (keys, damping) in MEANS.items():
        rows.groupBy(*keys).agg((F.sum("left") / (F.count("*") + damping)).alias("mean")).write.mode("overwrite").parquet(f"{path}/{name}")
        rows = (rows.join(spark.read.parquet(f"{path}/{name}"), keys)
                .withColumn("left", F.col("left") - F.col("mean")).drop("mean"))
    credit_mean, credit_sd = credit_stats(ratings)
    z = scaled_credit(F.col("creditLimit"), credit_mean, credit_sd)
    slope = rows.agg(F.sum(z * F.col("left")) / (F.sum(z * z) + 25)).first()[0]
    spark.createDataFrame([(mean, credit_mean, credit_sd, slope or 0.0)],
                          "mean double, credit_mean double, credit_sd double, credit_slope double").write.mode("overwrite").parquet(f"{path}/level")
    return RatingModel(spark, path)


def judge(model: RatingModel, ratings: DataFrame) -> DataFrame:
    """One row: ratings fitted and held out, and the error over the latter, also that of
    predicting the mean; no error without ratings of both kinds."""
    out, rating, mean = held_out(), F.col("productRating"), F.lit(model.level["mean"]).cast("double")
    both = F.zip_with("customer_vector", "product_vector", lambda a, b: a * b)
    error = lambda predicted: F.sqrt(F.avg(F.when(out & mean.isNotNull(), F.pow(rating - predicted, F.lit(2)))))
    return model.products(model.customers(ratings)).agg(
        F.count_if(~out).alias("fitted_ratings"), F.count_if(out).alias("held_out_ratings"),
        error(F.aggregate(both, F.lit(0.0), lambda s, x: s + x)).alias("rmse"), error(mean).alias("baseline_rmse"))
