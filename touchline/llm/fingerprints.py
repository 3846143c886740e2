"""Document fingerprints that tell how two versions differ: invertible Bloom lookup sketches.

A text is a set of paragraph digests. Its sketch has three subtables, and each digest is XOR-ed
into one cell of each. Subtracting the sketches of two versions (XOR again) cancels the paragraphs
they share. A cell left with a single digest shows it, as digests carry a checksum; taking found
digests out uncovers more (peeling), until all differing paragraphs are known. A difference too
large for its sketch is tried again with a larger one: several sketches side by side, each for the
digests that a hash sends there. Parts that fail again grow in turn, so every row stays small.

Only DataFrame functions run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import Workspace

#: Cells of a subtable, and into how many parts a sketch grows that can't be peeled.
CELLS = 8
_PARTS = 8
_SUBTABLES = 3
#: Rounds of peeling; a sketch that needs more is rare and grows instead.
_ROUNDS = 8
_PARTS_PER_TASK = 20000

#: The start of a text is cut finer, so that short texts have several paragraphs too.
_HEAD_CHARS = 400
_HEAD_PARAGRAPH, _PARAGRAPH = 24, 200


def _paragraphs(text: Column, least: int) -> Column:
    """Pieces of ``least`` characters up to the next end of a sentence or line; lines always end one."""
    return F.regexp_extract_all(text, F.lit(rf"[^\n]{{0,{least}}}[^\n.!?]*[\n.!?]*"), F.lit(0))


def _with_checksum(value: Column) -> Column:
    upper = F.shiftleft(F.shiftright(value, 16), 16)
    return upper.bitwiseOR(F.xxhash64(upper).bitwiseAND(F.lit(0xFFFF)))


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; a null or empty text has none."""
    text = F.coalesce(text, F.lit(""))
    pieces = F.concat(_paragraphs(F.substring(text, 1, _HEAD_CHARS), _HEAD_PARAGRAPH),
                      _paragraphs(F.substring(text, _HEAD_CHARS + 1, 2**31 - 1), _PARAGRAPH))
    return F.array_distinct(F.transform(F.array_remove(pieces, ""), lambda p: _with_checksum(F.xxhash64(p))))


def _xor(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _cell(digest: Column, subtable: Column, seed: Column, cells: int) -> Column:
    return subtable * cells + F.pmod(F.xxhash64(digest, subtable, seed), F.lit(cells)).cast("int")


def sketch(digests: Column, seed: Column | None = None, cells: int = CELLS) -> Column:
    """The cells of a digest set, one subtable after the other, and a hash of the whole set at the end."""
    seed = F.lit(0) if seed is None else seed
    placed = F.transform(digests, lambda x: F.struct(
        x.alias("digest"), *[_cell(x, F.lit(t), seed, cells).alias(f"cell_{t}") for t in range(_SUBTABLES)]))

    def subtable(rows: Column, t: int) -> Column:
        return F.transform(F.sequence(F.lit(t * cells), F.lit((t + 1) * cells - 1)), lambda i: F.aggregate(
            F.filter(rows, lambda r: r[f"cell_{t}"] == i), F.lit(0).cast("long"), lambda a, r: a.bitwiseXOR(r["digest"])))

    whole = _xor(F.transform(digests, lambda x: F.xxhash64(x, F.lit("set"))))
    return _with(placed, lambda rows: F.concat(*[subtable(rows, t) for t in range(_SUBTABLES)], F.array(whole)))


def fingerprint(cells: Column) -> Column:
    """A sketch as text: its cells in hex."""
    return F.array_join(F.transform(cells, lambda c: F.lpad(F.hex(c), 16, "0")), "")


def _subtract(one: Column, other: Column) -> Column:
    return F.zip_with(one, other, lambda a, b: a.bitwiseXOR(b))


def _differing(difference: Column, seed: Column, cells: int) -> Column:
    """Number of digests in a subtracted sketch, or null if peeling leaves some."""
    def single(value: Column, i: Column) -> Column:
        table = F.floor(i / cells).cast("int")
        return (value != 0) & (i < _SUBTABLES * cells) & (value == _with_checksum(value)) & (_cell(value, table, seed, cells) == i)

    def peel(state: Column, _: Column) -> Column:
        # A digest found twice was none: the second find takes it back.
        after = lambda new: F.struct(
            _subtract(state["left"], sketch(new, seed, cells)).alias("left"),
            F.concat(F.array_except(state["found"], new), F.array_except(new, state["found"])).alias("found"))
        return _with(F.array_distinct(F.filter(state["left"], single)), lambda new: F.when(F.size(new) == 0, state).otherwise(after(new)))

    start = F.struct(difference.alias("left"), F.array().cast("array<long>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, peel,
                       lambda end: F.when(F.forall(end["left"], lambda c: c == 0), F.size(end["found"])))


def likeness(pairs: DataFrame, cells: int = CELLS) -> DataFrame:
    """Share of paragraphs that two texts have in common, from the difference of their sketches.

    ``pairs`` has a unique long ``pair``, the digest sets ``one`` and ``other`` and their sketches
    ``one_sketch`` and ``other_sketch`` of ``cells``. Returns ``pair`` and ``likeness``: shared
    paragraphs over all paragraphs of both, 1 if neither has any.
    """
    work = Workspace(pairs.sparkSession, "fingerprints")
    parts, solved, seed = pairs.withColumn("part", F.lit(0).cast("long")), None, 0
    while True:
        peeled = parts.select("pair", "part", "one", "other", _differing(_subtract(F.col("one_sketch"), F.col("other_sketch")), F.lit(seed), cells).alias("differing"))
        unsolved = lambda c: F.when(F.col("differing").isNull(), F.col(c)).alias(c)
        tried = work.keep(peeled.select("pair", "part", (F.size("one") + F.size("other")).alias("size"), "differing", unsolved("one"), unsolved("other")),
                          f"attempt_{seed}")
        found = tried.where("differing IS NOT NULL").select("pair", "size", "differing")
        solved = found if solved is None else solved.unionByName(found)
        waiting = tried.where("differing IS NULL")
        if not (count := waiting.count()):
            break
        seed += 1
        sent_to = lambda p: lambda x: F.pmod(F.xxhash64(x, F.lit("part"), F.lit(seed)), F.lit(_PARTS)) == p
        split = F.array(*[F.struct((F.col("part") * _PARTS + p).alias("part"), F.filter("one", sent_to(p)).alias("one"),
                                   F.filter("other", sent_to(p)).alias("other")) for p in range(_PARTS)])
        parts = (waiting.repartition(1 + count * _PARTS // _PARTS_PER_TASK, "pair", "part").select("pair", F.inline(split))
                 .where("size(one) + size(other) > 0")
                 .select("*", *[sketch(F.col(c), F.lit(seed), cells).alias(f"{c}_sketch") for c in ("one", "other")]))
    same = F.sum("size") - F.sum("differing")
    return solved.groupBy("pair").agg(
        F.coalesce(F.try_divide(same, F.sum("size") + F.sum("differing")), F.lit(1.0)).cast("double").alias("likeness"))
