"""A clean basket table: every line once and every product under one name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.items import basket_items
from marketlens.functions.text import item_spelling, normal_item
from marketlens.operators.baskets import item_counts
from marketlens.plans.baskets.queries import dedup_lines
from marketlens.session import checkpoint_dir, join_path, work_dir
from marketlens.sources.tables import basket_lines


def product_names(lines: DataFrame) -> DataFrame:
    """(item, product, n): what each raw item is called.

    Items that differ only by case, white space around them or Unicode form are one
    product. Its name is the most frequent spelling, the first in code-point order
    among equals. Items without any character left are no products.
    """
    items = item_counts(lines).withColumns({"spelling": item_spelling("item"), "normal": normal_item("item")}).where(F.col("spelling") != "")
    checkpoint_dir(lines.sparkSession)
    items = items.checkpoint(eager=True)
    spellings = items.groupBy("normal", "spelling").agg(F.sum("n").alias("n"))
    names = spellings.groupBy("normal").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("first"))
    return items.join(names, "normal").select("item", F.col("first.spelling").alias("product"), "n")


def basket_cleaning_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``baskets`` (each line's products in order), ``names`` (which raw item
    became which product) and ``without_products`` (the lines that have none) to
    ``out_dir``; returns the baskets."""
    out_dir = out_dir or work_dir(spark, "clean_baskets")
    kept = ["line_id", "store_code", "written_at", "line"]
    checkpoint_dir(spark)
    lines = dedup_lines(basket_lines(spark, source_dir), kept).select(*kept).checkpoint(eager=True)
    product_names(lines).write.mode("overwrite").parquet(join_path(out_dir, "names"))
    names = spark.read.parquet(join_path(out_dir, "names")).select("item", "product")

    items = lines.select("line_id", F.posexplode(basket_items("line")).alias("position", "item")).join(names, "item")
    products = items.groupBy("line_id").agg(F.array_sort(F.collect_list(F.struct("position", "product")))["product"].alias("products"))
    baskets = lines.join(products, "line_id", "left").checkpoint(eager=True)
    baskets.where("products is null").drop("products").write.mode("overwrite").parquet(join_path(out_dir, "without_products"))
    baskets = baskets.where("products is not null").select("line_id", "store_code", "written_at", "products")
    baskets.write.mode("overwrite").parquet(join_path(out_dir, "baskets"))
    return spark.read.schema(baskets.schema).parquet(join_path(out_dir, "baskets"))
