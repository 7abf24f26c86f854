"""The trie of all conversation prefixes, for sharing the work on turns that many have in common.

All sequences are cut at half of the greatest depth, the halves again at theirs, and so on (the
recursion of van Emde Boas). On the way down every cut prefix gets a name, made of the name of the
trie above it and the content of the half before the cut; that roots the lower forest, so the upper
trie and all lower forests are built in the same step. On the way back the totals of the lower halves
are grafted on the upper ones. Steps grow with the logarithm of the depth, and no step needs a
whole conversation, or all members of a node, in one place.

Each node has one representative, the smallest conversation that passes it. What a node adds to the
totals above is booked on the representative's path, so a total is a sum over the node's members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.stored import stored
from tablelearn.operators.ranking import rank_by_order

#: Ids that are joined to one text before the texts of a node are hashed one after another.
IDS_IN_TEXT = 10_000


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``at`` (turns passed, from 0), the digest ``next`` of the turn that follows, if
    any, and ``size``, the bytes of the last turn's text."""
    content = F.sha2(F.concat(F.sha2("role", 256), "text"), 256)
    filled = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    ordered = rank_by_order(filled.select("conv_id", "turn", content.alias("content"),
                                          F.octet_length("text").alias("size")),
                            "turn", "content", rank_col="at", partition_cols=["conv_id"])
    no_size, no_turn = F.lit(None).cast("int"), F.lit(None).cast("string")
    ends = F.array(F.struct("at", F.col("content").alias("next"), no_size.alias("size")),
                   F.struct((F.col("at") + 1).alias("at"), no_turn.alias("next"), "size"))
    steps = ordered.select("conv_id", F.inline(ends))
    if conversations is not None:
        start = F.lit(0).cast("long").alias("at")
        steps = steps.union(conversations.where("conv_id IS NOT NULL").select(
            "conv_id", start, no_turn, no_size))
    return steps.groupBy("conv_id", "at").agg(F.max("next").alias("next"),
                                              F.max("size").alias("size"))


def _beside(rows: DataFrame, cuts: int, joined: Callable[[Column, Column], Column], start: Column,
            above: bool) -> DataFrame:
    """``conv_id``, ``at`` and ``beside``: the values of the conversation's ``rows(conv_id, at,
    value)`` above ``at``, or else below it, joined in order from ``start``.

    ``cuts`` is how often the greatest depth is halved.
    """
    halves = [rows.select("conv_id", F.col("at").alias("part"), "value")]
    upper, lower = F.col("upper"), F.col("lower")
    for _ in range(cuts):
        def half(number: int) -> Column:
            return F.max(F.when(F.col("part") % 2 == number, F.col("value")))

        whole = halves[-1].groupBy("conv_id", F.floor(F.col("part") / 2).alias("part")).agg(
            half(0).alias("upper"), half(1).alias("lower"), (F.count("*") > 1).alias("is_cut"))
        halves.append(stored(whole.withColumn(
            "value", F.when(F.col("is_cut"), joined(upper, lower)).otherwise(upper)), "halves"))
    beside = halves[-1].select("conv_id", "part", start.alias("beside"))
    for own in reversed(halves[1:]):
        outside = F.col("beside")
        inner = [outside, joined(outside, upper)] if above else [
            F.when(F.col("is_cut"), joined(lower, outside)).otherwise(outside), outside]
        both = F.array(*[F.struct((F.col("part") * 2 + k).alias("part"), side.alias("beside"))
                         for k, side in enumerate(inner)])
        beside = beside.join(own, ["conv_id", "part"]).select(
            "conv_id", F.inline(F.when(F.col("is_cut"), both).otherwise(F.slice(both, 1, 1))))
    return beside.withColumnRenamed("part", "at")


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """``top``, ``depth`` and ``ends_sha256``: the hash of the ascending ids that end in a node."""
    ranked = rank_by_order(ends, "conv_id", partition_cols=["top", "depth"])
    in_order = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    texts = ranked.groupBy("top", "depth", F.floor(F.col("rank") / IDS_IN_TEXT).alias("part")) \
        .agg(F.array_join(in_order, ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for top, depth, part, ids in batch.itertuples(index=False):
                if part:
                    digest.update(f",{ids}".encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (top, depth), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["top", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["top", "depth", "ends_sha256"])

    return (texts.repartition("top", "depth").sortWithinPartitions("top", "depth", "part")
            .mapInPandas(hashed, "top long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) in ``turns(conv_id, turn,
    role, text)``, from the empty one, which all conversations share.

    ``conv_id`` is the smallest conversation that starts with it, ``depth`` its number of turns and
    ``parent_conv_id`` the ``conv_id`` of the sequence without the last turn (null for the empty
    one). ``n_convs`` conversations start with it, ``n_children`` sequences continue it by one turn
    and ``n_leaves`` of its continuations, itself included, go no further. ``saved_tokens`` is what
    caching saves in it and its continuations: for each, the UTF-8 bytes of the last turn's text,
    times the conversations that need not read it again. ``ends_sha256`` is the SHA-256 of the ids
    that end here, ascending and joined by commas.

    A missing role or text counts as empty; a missing turn number comes first, and turns with equal
    numbers come in a fixed order of their content, repeated rows included. ``conversations(conv_id)``
    adds those without turns. Rows without a conversation are left out. No conversation, no row.
    """
    steps = stored(_steps(turns, conversations), "steps")
    deepest = steps.agg(F.max("at")).first()[0] or 0
    cuts = int(deepest).bit_length()
    names = _beside(steps.withColumnRenamed("next", "value"), cuts,
                    lambda upper, lower: F.sha2(F.concat(upper, lower), 256), F.lit("root"), True)
    paths = stored(steps.join(names, ["conv_id", "at"]), "paths")

    # Written first, so that Spark can split the join where very many conversations pass one node.
    nodes = stored(paths.groupBy("beside").agg(
        F.min("conv_id").alias("top"), F.max("size").alias("size"), F.count("*").alias("n_convs")),
        "named-nodes")
    paths = stored(paths.select("conv_id", "at", "next", "beside").join(nodes, "beside")
                   .drop("beside"), "members")
    own = paths.where("conv_id = top").drop("top", "next")
    above = paths.select("conv_id", (F.col("at") + 1).alias("at"), F.col("top").alias("parent"))
    own = stored(own.join(above, ["conv_id", "at"], "left"), "nodes")
    children = own.where("at > 0").groupBy(F.col("parent").alias("conv_id"),
                                           (F.col("at") - 1).alias("at")) \
        .agg(F.count("*").alias("n_children"))
    own = own.join(children, ["conv_id", "at"], "left").fillna(0, ["n_children", "size"])

    booked = own.select("conv_id", "at", F.struct(
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")).alias("value"))
    nothing = F.struct(F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))

    def added(a: Column, b: Column) -> Column:
        return F.struct(*[(a[c] + b[c]).alias(c) for c in ("leaves", "saved")])

    values = stored(paths.select("conv_id", "at", "top").join(booked, ["conv_id", "at"], "left")
                    .withColumn("value", F.coalesce("value", nothing)), "booked")
    grafted = _beside(values, cuts, added, nothing, False)
    totals = (values.join(grafted, ["conv_id", "at"])
              .select("top", "at", added(F.col("value"), F.col("beside")).alias("all"))
              .groupBy(F.col("top").alias("conv_id"), "at")
              .agg(F.sum("all.leaves").alias("n_leaves"), F.sum("all.saved").alias("saved_tokens")))
    ends = _hashed_ids(paths.where("next IS NULL").select("top", F.col("at").alias("depth"), "conv_id"))
    return (own.join(totals, ["conv_id", "at"]).withColumnRenamed("at", "depth")
            .join(ends.withColumnRenamed("top", "conv_id"), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
