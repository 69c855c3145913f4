"""Chat logs as training texts, one for each conversation that no longer one contains.

A chat service logs a conversation again after every turn. Rolling hashes of all
turn prefixes show which logged conversations are the beginning of a longer one;
those are dropped, and of equal conversations the smallest conv_id stays. What is
left is rendered with a chat template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import corpus_table, stored

START, END = "<|im_start|>", "<|im_end|>"


def turn_prefixes(logs: DataFrame) -> DataFrame:
    """(conv_id, prefix, whole) for the first turn of each conversation, the first two, and so on.

    ``logs`` has conv_id and the digests of its turns in order. A prefix is its length and
    two running sums of hashes of turn and place, so that each turn costs the same
    however many went before.
    """
    steps = logs.select("conv_id", F.size("digests").alias("n"), F.posexplode("digests").alias("i", "digest"))
    so_far = Window.partitionBy("conv_id").orderBy("i")
    sums = [F.sum(F.xxhash64(F.lit(seed), "i", "digest").cast("decimal(38,0)")).over(so_far).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    return steps.select("conv_id", F.struct("i", *sums).alias("prefix"), (F.col("i") == F.col("n") - 1).alias("whole"))


def rendered(role: Column, text: Column) -> Column:
    """One turn in the template. Its own marks inside a text are broken up, so that no text can open or end a turn."""
    for mark in (START, END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("|", "| ")))
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and prompt of every conversation that is not part of a longer one.

    ``turns`` has conv_id, turn, role and text. Turns are read by number; repeated rows
    count once, different rows with one number follow each other by role and text.
    A null role counts as ``user``, a null text as empty, a null turn comes
    first. Rows without a conv_id belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
    turns = turns.filter("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.md5(F.concat("role", F.lit("\0"), "text").cast("binary"))
    order = F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-(1 << 63))).alias("turn"), "role", digest.alias("digest"))))
    logs = turns.groupBy("conv_id").agg(order.alias("turns")).select("conv_id", F.col("turns.digest").alias("digests"))
    prefixes = stored(turn_prefixes(logs), "prefixes")

    begun = prefixes.filter("not whole").select("prefix").distinct()
    kept = prefixes.filter("whole").groupBy("prefix").agg(F.min("conv_id").alias("conv_id")).join(begun, "prefix", "left_anti").select("conv_id")

    line = F.struct(F.coalesce("turn", F.lit(-(1 << 63))).alias("turn"), "role", digest.alias("digest"), rendered(F.col("role"), F.col("text")).alias("line"))
    lines = turns.join(kept, "conv_id", "left_semi").groupBy("conv_id").agg(F.array_sort(F.collect_set(line)).alias("lines"))
    return lines.select("conv_id", F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("prompt"))


def chat_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts from the whole conversations table."""
    return maximal_conversations(corpus_table(spark, folder, "conversations"))
