"""Document fingerprints that tell two versions of a text apart: invertible Bloom lookup sketches.

Every paragraph has a 64-bit digest; a long one is cut into pieces first, so
that an edit changes the digests near it only. A sketch deals the digests of a text to a
few cells; a cell holds their number, their exclusive or, and that of their
check sums. Subtracting two sketches cancels the paragraphs that both texts
have. A cell that is left with a single digest reveals it, and taking this digest out
of its other cells reveals more. Texts with many paragraphs get several
sketches from the start, and where too many differ for the cells of one, its
digests are dealt to others, and so on.

Everything is built from Spark's own functions and runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sparkferry.operators.clean import quoted
from sparkferry.session import checkpoint

#: A digest has one cell in each of three tables.
TABLES, CELLS = 3, 8
#: Rounds of peeling; a sketch that takes more counts as failed and is dealt anew. Few do.
ROUNDS = 10
#: Bits of a digest that choose its cell in a table; others choose the sketch.
CELL_BITS = 3
#: Digests of both texts that a sketch gets on average, all of which may differ; and sketches dealt to at once.
FULL, MOST_SKETCHES = 18, 64
#: Characters up to which a line is one paragraph, and characters of a piece at most.
LONG_LINE, LONGEST_PIECE = 80, 128
#: One in so many different units (a word or less) ends a piece.
UNITS = 16


def line_pieces(line: Column) -> Column:
    """A line as an array of pieces: itself if it is short.

    A long line is cut after units chosen by their own digest, so the cuts
    after an edit fall where they did before. Units end with every character
    but most small Latin letters, which also divides text without spaces.
    """
    marked = F.transform(F.split(line, "(?<=[^b-z])"), lambda unit: F.when(
        F.xxhash64(unit).bitwiseAND(UNITS - 1) == 0, F.concat(unit, F.lit("\n"))).otherwise(unit))
    return F.when(F.length(line) <= LONG_LINE, F.array(line)).otherwise(
        F.regexp_extract_all(F.array_join(marked, ""), F.lit(f"[^\n]{{1,{LONGEST_PIECE}}}"), F.lit(0)))


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's lines and pieces of long lines, without blank ones; null counts as empty."""
    pieces = F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), line_pieces))
    return F.array_distinct(F.transform(F.filter(pieces, lambda piece: F.trim(piece) != ""), lambda piece: F.xxhash64(piece)))


def _long(number: int) -> Column:
    return F.lit(number).cast("long")


def _cell(digest: Column, table: int) -> Column:
    """The bits of a digest that name its cell in a table, left in their place."""
    return digest.bitwiseAND(_long(CELLS - 1 << CELL_BITS * table))


def _cells(table: int) -> Column:
    """The names of a table's cells, in order."""
    return F.sequence(_long(0), _long(CELLS - 1 << CELL_BITS * table), _long(1 << CELL_BITS * table))


def _put(cell: Column, n: Column, digest: Column) -> Column:
    """A cell after adding ``n`` to its count and the digest to its sums; adding it again takes it out."""
    return F.struct((cell["n"] + n).alias("n"), cell["digests"].bitwiseXOR(digest).alias("digests"),
                    cell["checks"].bitwiseXOR(F.xxhash64(digest)).alias("checks"))


def sketch(digests: Column) -> Column:
    """The cells of an array of distinct digests."""
    empty = F.struct(F.lit(0).alias("n"), _long(0).alias("digests"), _long(0).alias("checks"))

    def table(t: int) -> Column:
        return F.transform(_cells(t), lambda name: F.aggregate(
            F.filter(digests, lambda d: _cell(d, t) == name), empty, lambda cell, d: _put(cell, F.lit(1), d)))

    return F.flatten(F.array(*map(table, range(TABLES))))


def sketch_text(cells: Column) -> Column:
    """A sketch as text: count, digests and checks of each cell in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(
        ":", F.hex(c["n"]), F.hex(c["digests"]), F.hex(c["checks"]))), ",")


def subtract(left: Column, right: Column) -> Column:
    """Cells of what only one of two sketches holds; counts of what only the right one has are negative."""
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["digests"].bitwiseXOR(b["digests"]).alias("digests"),
        a["checks"].bitwiseXOR(b["checks"]).alias("checks")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def peel(cells: Column) -> Column:
    """Recover the digests in subtracted cells: ``struct<live, cells, found>`` with the number found.

    A cell whose checks are those of its digests holds a single one, of either
    side. Recovery is complete when every cell is empty in the end.
    """
    def singles(of: Column) -> Column:
        return F.array_distinct(F.transform(
            F.filter(of, lambda c: (c["checks"] != 0) & (F.xxhash64(c["digests"]) == c["checks"])), lambda c: c["digests"]))

    def without(of: Column, fresh: Column) -> Column:
        def take(cell: Column, digest: Column) -> Column:
            return F.struct(cell["digests"].bitwiseXOR(digest).alias("digests"),
                            cell["checks"].bitwiseXOR(F.xxhash64(digest)).alias("checks"))

        def table(t: int) -> Column:
            return F.zip_with(F.slice(of, t * CELLS + 1, CELLS), _cells(t), lambda cell, name: F.when(
                cell["checks"] == 0, cell).otherwise(F.aggregate(F.filter(fresh, lambda d: _cell(d, t) == name), cell, take)))

        return F.flatten(F.array(*map(table, range(TABLES))))

    def step(state: Column, _: Column) -> Column:
        def take_out(fresh: Column) -> Column:
            some = F.size(fresh) > 0
            return F.struct(some.alias("live"), F.when(some, without(state["cells"], fresh)).otherwise(state["cells"]).alias("cells"),
                            (state["found"] + F.size(fresh)).alias("found"))

        return F.when(state["live"], _let(singles(state["cells"]), take_out)).otherwise(state)

    begin = F.struct(F.lit(True).alias("live"), F.transform(cells, lambda c: F.struct(
        c["digests"].alias("digests"), c["checks"].alias("checks"))).alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), begin, step)


def count_differences(pairs: DataFrame) -> DataFrame:
    """How many digests only one side of each pair has: columns ``pair`` and ``differing``.

    ``pairs`` has a unique ``pair`` and two arrays of distinct digests, ``a``
    and ``b``. The sizes of both choose the number of sketches. Those that can't be peeled are tried
    again with their digests dealt to two others at least. So long texts take more rounds, not larger rows.
    """
    done, rest, turn = [], pairs.select("pair", "a", "b"), 0
    while True:
        size = F.size("a") + F.size("b")
        number = F.least(F.lit(MOST_SKETCHES), F.greatest(F.lit(1 if turn == 0 else 2), F.ceil(size / FULL))).cast("int")

        def dealt(side: str) -> Column:
            def choice(digest: Column) -> Column:  # another one in each turn
                return F.shiftrightunsigned(digest, TABLES * CELL_BITS) if turn == 0 else F.xxhash64(digest, F.lit(turn))

            return F.filter(side, lambda d: F.pmod(choice(d), F.col("number")) == F.col("part"))

        parts = (rest.withColumn("number", number).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("number") - 1)))
                 .select("pair", dealt("a").alias("a"), dealt("b").alias("b")).where((F.size("a") > 0) | (F.size("b") > 0)))
        peeled = F.when(size <= 3 * FULL, peel(subtract(sketch(F.col("a")), sketch(F.col("b")))))
        tried = checkpoint(parts.withColumn("_p", peeled)
                           .withColumn("_ok", F.col("_p").isNotNull() & ~F.exists("_p.cells", lambda c: (c["digests"] != 0) | (c["checks"] != 0)))
                           .select("pair", F.col("_p.found").alias("differing"), "_ok",
                                   *[F.when(~F.col("_ok"), F.col(side)).alias(side) for side in ("a", "b")]))
        done.append(tried.where("_ok").select("pair", "differing"))
        rest, turn = tried.where("not _ok").select("pair", "a", "b"), turn + 1
        if rest.isEmpty():
            return reduce(DataFrame.unionAll, done).groupBy("pair").agg(F.sum("differing").alias("differing"))


def fingerprint_versions(versions: DataFrame, others: dict[str, str], *, text: str = "text",
                         keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprints of a text column and of other texts beside it, and how alike they are.

    ``others`` names further text columns and gives each a short name; a column of arrays is taken
    for texts' ``paragraph_digests``, so that a text compared more than once needs cutting only once. The result has the
    ``keep`` columns, ``fingerprint``, and for each short name ``x`` the columns
    ``x_fingerprint`` and ``near_x``: the share of common paragraphs (or pieces of
    long ones) among all those of both texts, from the number of differing digests that peeling
    recovers. Texts without paragraphs are equal to each other (1) and to
    nothing else (0). Equal texts have equal fingerprints; null counts as empty.
    """
    names = ["text", *others.values()]

    def digests_of(column: str) -> Column:
        ready = isinstance(versions.schema[column].dataType, ArrayType)
        return quoted(column) if ready else paragraph_digests(quoted(column))

    digests = checkpoint(versions.select(
        *map(quoted, keep), *[digests_of(c).alias(f"_{x}") for c, x in zip([text, *others], names)])
        .withColumns({f"_n_{x}": F.size(f"_{x}") for x in names})  # so that an array needn't be shuffled for its size
        .withColumn("_row", F.monotonically_increasing_id()))
    sides = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"_{x}").alias("b")) for i, x in enumerate(others.values())])
    pairs = (digests.select("_row", F.col("_text").alias("a"), F.explode(sides).alias("s"))
             .select(F.struct("_row", "s.i").alias("pair"), "a", "s.b"))
    found = (count_differences(pairs).groupBy("pair._row")
             .agg(*[F.sum(F.when(F.col("pair.i") == i, F.col("differing"))).alias(f"_d{i}") for i in range(len(others))]))
    columns = [sketch_text(sketch(F.col("_text"))).alias("fingerprint")]
    for i, x in enumerate(others.values()):
        both, differing = F.col("_n_text") + F.col(f"_n_{x}"), F.coalesce(f"_d{i}", F.lit(0))
        columns += [sketch_text(sketch(F.col(f"_{x}"))).alias(f"{x}_fingerprint"),
                    F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing)).alias(f"near_{x}")]
    return digests.join(found, "_row", "left").select(*map(quoted, keep), *columns)
