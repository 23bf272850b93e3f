"""Mixing sources to target weights by pivotal rounding, in DataFrame operations alone.

Every document should be taken target / size times, which is seldom a whole number.  The whole part is taken for
certain; the fractions are rounded by the pivotal method: two documents transfer expected words between them, in a
random direction with balanced odds, until one of them is certain to be in or out, and the other meets the next
one.  No transfer changes the expected words of the source, so the mix ends within one document of its target.
Groups of documents are rounded independently and their open residuals meet in the next level of a tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.texts import word_count
from cinelytics.session import shared_dir

GROUP = 64
NEARLY = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words that each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  ``weights`` repeat over the sources in code-point order, null last, and
    divide ``share`` times all words; a target stops at ``most`` times its source, and the excess goes to the
    others by weight, again and again.  That ends where target = min(cap, level x weight) for one common level:
    sources fill up in the order of cap / weight, so running totals over that order give the level directly.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    every = Window.partitionBy()
    full = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(full), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    level = F.max(F.when(F.col("level") <= F.col("ratio") * (1 + NEARLY), F.col("level"))).over(every)
    levels = ranked.withColumn("level", left / open_weight).withColumn("common", level)
    filled = F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", filled.alias("target"))


# One group, rounded from its first member on: `open` is the document still undecided, `done` the decided ones.
# Each step moves `shift` expected words from b to a, in the direction drawn, until one part is 0 or 1.
ROUND_GROUP = """
aggregate(slice(members, 2, size(members)), named_struct('open', members[0], 'done', slice(members, 1, 0)),
  (s, b) -> transform(transform(transform(array(named_struct(
        'up', least((1 - s.open.part) * s.open.size, b.part * b.size),
        'down', least(s.open.part * s.open.size, (1 - b.part) * b.size),
        'draw', xxhash64({seed}, s.open.draw, b.draw, s.open.doc.doc_id, b.doc.doc_id) / power(2D, 64) + 0.5D)),
      m -> if(m.draw * (m.up + m.down) < m.down, m.up, -m.down)),
    shift -> named_struct(
        'a', named_struct('draw', s.open.draw, 'doc', s.open.doc, 'size', s.open.size, 'copies', s.open.copies,
                          'part', s.open.part + shift / s.open.size),
        'b', named_struct('draw', b.draw, 'doc', b.doc, 'size', b.size, 'copies', b.copies,
                          'part', b.part - shift / b.size))),
    p -> if(p.a.part < {nearly} OR p.a.part > 1 - {nearly},
            named_struct('open', p.b, 'done', concat(s.done, array(p.a))),
            named_struct('open', p.a, 'done', concat(s.done, array(p.b)))))[0])
"""


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 7, carry: tuple[str, ...] = ()) -> DataFrame:
    """Choose how many times each document enters a mix in which sources have the wanted weights.

    Reads ``doc_id``, ``text`` and ``source``; returns one row per document: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (words wanted of its source), ``copies`` and ``taken`` (size x copies).  A null
    text has no words and is not taken; a null source is a source of its own.  Equal rows are rounded one by one; columns
    named in ``carry`` come along after ``doc_id``, to tell such rows apart.
    The random draws are hashes of ids and texts, so a rerun gives the same mix.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.struct("doc_id", *carry).alias("doc"), "source", word_count().alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    most_rows = sizes.agg(F.max("rows")).first()[0] or 0
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + NEARLY)
    planned = (rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
               .select("source", "source_size", "target", "doc", "size", "draw", whole.alias("copies"),
                       F.when(rate - whole > NEARLY, rate - whole).otherwise(0.0).alias("part")))
    result = ["doc.*", "size", "source_size", "target", "copies"]
    settled = planned.where("size = 0 OR part = 0").select(*result)

    groups = 1
    while groups * GROUP < most_rows:
        groups *= GROUP
    keys = ["source", "source_size", "target", "node"]
    member = F.struct("draw", "doc", F.col("size").cast("double").alias("size"), "copies", "part")
    level = planned.where("size > 0 AND part > 0").select(
        "source", "source_size", "target", F.pmod("draw", F.lit(groups)).alias("node"), member.alias("member"))
    out = [settled]
    while True:
        members = F.array_sort(F.collect_list("member")).alias("members")
        level = level.groupBy(*keys).agg(members).select(
            *keys, F.expr(ROUND_GROUP.format(seed=seed, nearly=f"{NEARLY}D")).alias("state"))
        done = level.select("source_size", "target", F.explode("state.done").alias("d"))
        out.append(done.select("d.doc.*", F.col("d.size").cast("long").alias("size"), "source_size", "target",
                               (F.col("d.copies") + F.round("d.part")).cast("long").alias("copies")))
        if groups == 1:
            break
        groups //= GROUP
        level = level.select("source", "source_size", "target", F.floor(F.col("node") / GROUP).alias("node"),
                             F.col("state.open").alias("member"))
    last = F.xxhash64(F.lit(seed), "state.open.draw") / F.lit(2.0 ** 64) + F.lit(0.5) < F.col("state.open.part")
    out.append(level.select("state.open.doc.*", F.col("state.open.size").cast("long").alias("size"), "source_size",
                            "target", (F.col("state.open.copies") + last.cast("int")).cast("long").alias("copies")))
    mixed = out[0]
    for part in out[1:]:
        mixed = mixed.unionByName(part)
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))
