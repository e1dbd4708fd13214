"""Repeated lines across documents, equal or but for a few edits, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.texts import ROW_KEY, drop_lines, full_lines, join_measured, staged, with_row_key, without_lines

#: Lines of one group that are compared by one row of the plan.
BLOCK = 64
#: Lines of one key that are compared as they are; more must agree in a second piece.
FEW = 4 * BLOCK
#: Pieces in which the lines of a common key must agree, at most.
PIECES = 3
#: Width of a class of line lengths, in edits. Wider classes need fewer keys and let more lines meet.
LENGTHS = 4
#: Place of a line in the table: by document, then by line.
PLACE = ("doc_id is null", "doc_id", *ROW_KEY, "line")


def edit_distance(a: Column, b: Column, most: int) -> Column:
    """Edits between two arrays of characters, exact up to ``most``, larger beyond.

    A band of ``2 * most + 1`` cells of the distance table follows the diagonal.
    Its vertical steps up and down are two bit sets, moved on by a whole column
    at once for each character of ``b``. Once the whole band is beyond ``most``
    the rest is passed over. ``a`` must have ``most`` characters at least, and
    the lengths must differ by no more than that.
    """
    width = 2 * most + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    size = F.size(a)

    def column(state: Column, j: Column) -> Column:
        up, down, edits = state["up"], state["down"], state["edits"]
        letter = F.get(b, j)
        # Null beyond either end of a, where nothing matches.
        equal = [F.when((j + (t - most) >= 0) & (F.get(a, F.greatest(j + (t - most), F.lit(0))) == letter), 1 << t).otherwise(0) for t in range(width)]
        match = equal[0]
        for bit in equal[1:]:
            match = match.bitwiseOR(bit)
        return bound(F.struct(match.alias("match"), up.alias("up"), down.alias("down"), edits.alias("edits")), lambda s: diagonal(s, j))

    def diagonal(s: Column, j: Column) -> Column:
        carried = (s["match"].bitwiseAND(s["up"]) + s["up"]).bitwiseXOR(s["up"])
        same = carried.bitwiseOR(s["match"]).bitwiseOR(s["down"]).bitwiseAND(F.lit(full))
        return bound(F.struct(same.alias("same"), s["up"].alias("up"), s["down"].alias("down"), s["edits"].alias("edits")), lambda x: moved(x, j))

    def moved(s: Column, j: Column) -> Column:
        right = s["down"].bitwiseOR(F.bitwise_not(s["same"].bitwiseOR(s["up"]))).bitwiseAND(F.lit(full))
        left = s["same"].bitwiseAND(s["up"])
        half = F.shiftright(s["same"], 1)
        last = F.greatest(size - 1 - j + most, F.lit(0))
        along = F.getbit(right, last).cast("int") - F.getbit(left, last).cast("int")
        step = F.when(j + most < size, F.when(s["same"].bitwiseAND(F.lit(top)) != 0, 0).otherwise(1)).otherwise(along)
        up = left.bitwiseOR(F.bitwise_not(half.bitwiseOR(right))).bitwiseAND(F.lit(full))
        return F.struct(up.alias("up"), half.bitwiseAND(right).alias("down"), (s["edits"] + step).alias("edits"))

    start = F.struct(F.lit(full << most & full).alias("up"), F.lit(0).alias("down"), F.lit(most).alias("edits"))
    # Neighbouring cells differ by one, so the lowest of the band bounds all the others.
    step = lambda state, j: F.when(state["edits"] > most + width - 1, state).otherwise(column(state, j))
    return F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, step)["edits"]


def common_start(a: Column, b: Column) -> Column:
    """How many characters two different strings have in common at their beginning, by halving steps."""
    steps = F.transform(F.sequence(F.length(F.bin(F.length(a))) - 1, F.lit(0), F.lit(-1)), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.left(a, n + step) == F.left(b, n + step), n + step).otherwise(n))


def odd_letters(text: Column) -> Column:
    """A bit per kind of character, set if the text has an odd number of them. One edit turns two bits at most."""
    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)))


def within(a: Column, b: Column, edits: int) -> Column:
    """Whether two different lines, given as ``text`` and ``size``, are at most ``edits`` edits apart."""
    # The distance needs as many characters as edits, so some of a long common start stay.
    start = F.greatest(F.least(common_start(a["text"], b["text"]), F.least(a["size"], b["size"]) - edits - 1), F.lit(0))
    letters = lambda line, n: F.split(F.substring(line["text"], n + 1, line["size"]), "")
    rest = bound(start, lambda n: F.struct(letters(a, n).alias("a"), letters(b, n).alias("b")))
    return bound(rest, lambda r: edit_distance(r["a"], r["b"], edits)) <= edits


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """The pieces by which each line can meet one that is at most ``edits`` edits away.

    A line has ``edits + 1`` segments, the first half placed from its start, the
    rest from its end. Of two lines that are near, one segment is untouched, with
    as many edits before it as segments, and the remaining edits after it at most.
    So the other line has it at the same place, or moved by no more than the
    smaller of these numbers. ``own`` keys are a line's segments, the others the
    pieces that could be one of another line.

    Lines meet only within a class of lengths, ``LENGTHS`` times ``edits`` wide. A
    line near the lower end of its class has the keys of the class below as well.
    ``lines`` has ``id`` and ``text``. ``rest`` is the text without the piece.
    """
    parts, span = edits + 1, LENGTHS * max(edits, 1)
    probes = [(below, i, shift) for below in (False, True) for i in range(parts) for shift in range(-min(i, edits - i), min(i, edits - i) + 1)]
    # A row per probe, so that one small expression is compiled for all of them.
    table = lambda below: F.array(*[F.struct(F.lit(i).alias("part"), F.lit(s).alias("shift"), F.lit(b).alias("below")) for b, i, s in probes if below or not b])
    sized = lines.select("id", "text", F.length("text").alias("size"), F.col("text").cast("binary").alias("data"))
    probed = sized.select("*", F.explode(F.when(F.col("size") % span < edits, table(True)).otherwise(table(False))).alias("probe")).select("id", "text", "data", "size", "probe.*")
    base = F.col("size") - F.col("size") % span - F.when(F.col("below"), span).otherwise(0)
    width = F.floor(base / parts).cast("int")
    place = F.when(F.col("part") <= edits - F.col("part"), width * F.col("part")).otherwise(F.col("size") - width * (parts - F.col("part")))
    begin = place + F.col("shift") + 1
    # With one byte a character, a piece is found without counting the characters before it.
    piece = F.when(F.length("data") == F.col("size"), F.substring("data", begin, width)).otherwise(F.substring("text", begin, width).cast("binary"))
    rest = F.concat(F.substring("text", F.lit(1), begin - 1), F.substring("text", begin + width, F.col("size")))
    return probed.select("id", F.xxhash64("part", base, piece).alias("key"), (F.col("shift") == 0).alias("own"), rest.alias("rest"))


def text_lines(docs: DataFrame) -> DataFrame:
    """The lines with text of keyed ``docs``: their place, ``text`` without outer blanks, and its 128-bit ``id``."""
    lines = docs.select("doc_id", *ROW_KEY, F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    lines = lines.withColumn("text", F.trim("text")).where("text != ''")
    return lines.withColumn("id", F.struct(F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")))


def met_keys(keys: DataFrame) -> DataFrame:
    """The keys by which different lines meet, one of them by a segment of its own, and how many rows each has."""
    shared = keys.groupBy("key").agg(F.min("id.x").alias("low"), F.max("id.x").alias("high"), F.max("own").alias("has_own"), F.count("*").alias("n"))
    return shared.where("has_own and low != high").select("key", "n")


def segment_members(lines: DataFrame, edits: int) -> DataFrame:
    """The lines that meet by a key: ``key``, ``id`` and whether the key is one of the line's own segments.

    Many different lines may share a piece, such as a common beginning. Without
    that piece near lines are still at most ``edits`` apart. So the lines of a
    common key must meet again in what is left of them.
    """
    found, keys = [], segment_keys(lines, edits)
    for turn in range(PIECES):
        last = turn == PIECES - 1
        met = staged(met_keys(keys), "shared-segments")
        few = met if last else met.where(F.col("n") <= FEW)
        found.append(staged(join_measured(keys, few.select("key"), ["key"], "inner").groupBy("key", "id").agg(F.max("own").alias("own")), "segment-members"))
        if last or not met.where(F.col("n") > FEW).limit(1).count():
            break
        common = join_measured(keys, met.where(F.col("n") > FEW).select("key"), ["key"], "inner").where(F.length("rest") > edits)
        again = staged(common.select(F.struct("key", "id").alias("id"), F.col("rest").alias("text")).distinct(), "common-segments")
        keys = segment_keys(again, edits).select(F.xxhash64("id.key", "key").alias("key"), "id.id", "own", "rest")
    return reduce(DataFrame.union, found)


def near_pairs(lines: DataFrame, first: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """For every different line the earliest one within ``edits`` edits that comes before it.

    Lines that share a key are compared in blocks, so that a key of very many
    lines is spread over tasks; a row leaves only for a line that repeats another.
    """
    long = lines.where(F.length("text") >= min_chars)
    members = segment_members(long, edits)
    wanted = staged(members.select("id").distinct(), "candidate-lines")
    texts = join_measured(long.select("id", "text"), wanted, ["id"], "inner").dropDuplicates(["id"])
    texts = texts.join(first, "id").select("id", F.struct("id", "place", "text", F.length("text").alias("size"), odd_letters(F.col("text")).alias("odd")).alias("one"))
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).join(texts, "id")
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.struct("one", "own", "block")
    groups = met.groupBy("key", F.least("block", "other").alias("b1"), F.greatest("block", "other").alias("b2")).agg(F.collect_list(side).alias("all"))

    def earlier(x: Column) -> Column:
        apart = lambda y: (x["own"] | y["own"]) & ((F.col("b1") == F.col("b2")) | (x["block"] != y["block"]))
        close = lambda y: (F.bit_count(x["one"]["odd"].bitwiseXOR(y["one"]["odd"])) <= 2 * edits) & (F.abs(x["one"]["size"] - y["one"]["size"]) <= edits)
        return F.filter("all", lambda y: F.when(close(y) & apart(y) & (y["one"]["place"] < x["one"]["place"]), within(x["one"], y["one"], edits)).otherwise(False))

    found = groups.select(F.explode(F.transform("all", lambda x: F.struct(x["one"]["id"].alias("id"), F.array_min(F.transform(earlier(x), lambda y: y["one"]["place"])).alias("near")))).alias("of"))
    return found.select("of.*").where("near is not null").groupBy("id").agg(F.min("near").alias("near"))


def repeats(docs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """The place of every repeated line and the ``original`` place, for keyed ``docs``."""
    lines = text_lines(docs)
    place = F.struct(*[F.expr(c).alias(f"p{k}") for k, c in enumerate(PLACE)])
    places = staged(lines.select("id", place.alias("place")), "line-places")
    first = places.groupBy("id").agg(F.min("place").alias("place"), F.count("*").alias("n"))
    near = near_pairs(lines, first.select("id", "place"), edits, min_chars)
    origin = first.join(near, "id", "left").where("n > 1 or near is not null").select("id", F.coalesce("near", "place").alias("original"))
    # Stored first, so that the rows of a very common line can be spread over tasks.
    found = join_measured(places, staged(origin, "repeated-lines"), ["id"], "inner", most=200_000)
    return found.where("place != original").select("place", "original")


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Every line that repeats an earlier line of the same or another document.

    Lines are compared without the blanks around them; blank lines do not count.
    A line repeats another if they are equal, or within ``edits`` edits (a
    character put in, left out or replaced) if both have ``min_chars``
    characters. Earlier means a smaller ``doc_id`` (null last), then the row's
    place in the table, then the line's in the text.

    Returns ``doc_id`` and ``line`` (from 0), and ``first_doc_id`` and
    ``first_line`` of the earliest line it repeats. Null and empty texts have
    no lines.
    """
    found = repeats(with_row_key(docs), edits, min_chars)
    return found.select(
        F.col("place.p1").alias("doc_id"), F.col("place.p4").alias("line"), F.col("original.p1").alias("first_doc_id"), F.col("original.p4").alias("first_line")
    )


def word_runs(text: Column, width: int = 5) -> Column:
    """Hashes of the different runs of ``width`` words in a text, in lower case; a shorter text is one run."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - width + 1, F.lit(1)))
    return F.array_distinct(bound(words, lambda w: F.transform(starts(w), lambda k: F.hash(F.slice(w, k, width)))))


def whole_copies(keyed: DataFrame, dropped: DataFrame, most: float, likeness: float) -> DataFrame:
    """``ROW_KEY`` of the documents in ``dropped`` that are near duplicates of one earlier document.

    ``dropped`` has ``ROW_KEY``, ``lines`` and ``other``, the key of the document
    that has most of these lines first. Only documents that would lose more than
    the share ``most`` of their lines are compared, each with what is left of
    its ``other``.
    """
    sizes = keyed.select(*ROW_KEY, full_lines(F.col("text")).alias("n"))
    likely = dropped.where("other is not null").join(sizes, list(ROW_KEY)).where(F.size("lines") > most * F.col("n"))
    likely = staged(likely.select(*ROW_KEY, "other"), "likely-copies")
    firsts = likely.select("other.*").distinct().join(dropped.select(*ROW_KEY, "lines"), list(ROW_KEY), "left")
    sides = staged(likely.unionByName(firsts, allowMissingColumns=True), "compared-documents")
    texts = join_measured(keyed.select(*ROW_KEY, "text"), sides, list(ROW_KEY), "inner")
    left = F.when(F.col("lines").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("lines")))
    runs = staged(texts.select(*ROW_KEY, "other", word_runs(left).alias("runs")), "word-runs")
    first = runs.where("other is null").select(F.struct(*ROW_KEY).alias("other"), F.col("runs").alias("first"))
    pairs = runs.where("other is not null").join(first, "other").withColumn("common", F.size(F.array_intersect("runs", "first")))
    return pairs.where(F.col("common") >= likeness * (F.size("runs") + F.size("first") - F.col("common"))).select(*ROW_KEY)


def drop_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20, most: float = 0.5, likeness: float = 0.8) -> DataFrame:
    """The documents without lines that repeat an earlier one; columns as in ``docs``.

    A document stays complete, for document-level deduplication to judge, if it
    is a copy as a whole: more than the share ``most`` of its lines would go, and
    its runs of five words have a Jaccard similarity of at least ``likeness``
    with those of one earlier document. All others lose every repeated line; a
    document of which nothing is left goes.
    """
    keyed = with_row_key(docs)
    key = lambda place: F.struct(F.col(f"{place}.p2").alias(ROW_KEY[0]), F.col(f"{place}.p3").alias(ROW_KEY[1]))
    found = repeats(keyed, edits, min_chars).select(key("place").alias("doc"), F.col("place.p4").alias("line"), key("original").alias("other"), F.struct("original.p0", "original.p1").alias("rank"))
    shared = found.groupBy("doc", "other", "rank").agg(F.collect_list("line").alias("lines"))
    # The earliest of the documents that share most lines, other than the document itself.
    nearest = F.min(F.when(F.col("doc") != F.col("other"), F.struct((-F.size("lines")).alias("n"), "rank", "other")))["other"]
    dropped = shared.groupBy("doc").agg(F.flatten(F.collect_list("lines")).alias("lines"), nearest.alias("other"))
    dropped = staged(dropped.select("doc.*", "lines", "other"), "dropped-lines")
    copies = staged(whole_copies(keyed, dropped, most, likeness), "whole-copies")
    return drop_lines(keyed, join_measured(dropped, copies, list(ROW_KEY), "left_anti"))
