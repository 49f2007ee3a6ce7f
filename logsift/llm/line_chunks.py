"""Remove multi-line passages that repeat across documents, line by line and by content-defined chunks.

From each line on, the fewest lines that reach PASSAGE_WORDS are compared as one run, and so are
the fewest that reach it up to each line. A repeated passage of that many words consists of such
runs, so it is found whole whatever stands around it. Shorter passages of several lines are found
by chunks: a rolling hash over the hashes of neighbouring lines decides where a chunk begins, so
they are mostly cut alike wherever they stand. A chunk of one line is taken together with the
chunk after it (at the end of a text, before it), unless that is a long line.

Everything is built from DataFrame functions. Texts are cut inside their own row, and passages are
compared by the SHA-256 digests of their lines, so no text is moved to find copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import stored

#: One neighbouring pair of lines in so many begins a chunk.
BOUNDARY_EVERY = 2
#: Words from which on a repeated passage is always found; a line of so many is long.
PASSAGE_WORDS = 50
#: Copies of one passage that are compared with it together; more are dealt into parts.
COPIES_TOGETHER = 256


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once for each row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _span(first: Column, n_lines: Column) -> Column:
    return F.struct(first.alias("first"), n_lines.alias("n_lines"))


def _runs(words: Column) -> Column:
    """Spans of the shortest runs of PASSAGE_WORDS that begin or end at each line, given the lines' words."""

    def reach(part: Column) -> Column:
        def add(run: Column, more: Column) -> Column:
            return F.when(run["words"] >= PASSAGE_WORDS, run).otherwise(
                F.struct((run["n_lines"] + 1).alias("n_lines"), (run["words"] + more).alias("words"))
            )

        return F.aggregate(part, F.struct(F.lit(0).alias("n_lines"), F.lit(0).alias("words")), add)

    def onward(_: Column, k: Column) -> Column:
        run = reach(F.slice(words, k + 1, PASSAGE_WORDS))  # each line has a word at least
        return _with(run, lambda run: F.when(run["words"] >= PASSAGE_WORDS, _span(k, run["n_lines"])))

    def backward(own: Column, k: Column) -> Column:
        begin = F.greatest(k - (PASSAGE_WORDS - 1), F.lit(0))
        run = reach(F.reverse(F.slice(words, begin + 1, k - begin + 1)))
        # If the run is too short without its last line, it is also the one from its first line on.
        return _with(run, lambda run: F.when(run["words"] - own >= PASSAGE_WORDS, _span(k - run["n_lines"] + 1, run["n_lines"])))

    return F.filter(F.concat(F.transform(words, onward), F.transform(words, backward)), lambda span: span.isNotNull())


def _short_chunks(marks: Column, words: Column) -> Column:
    """Spans of the chunks of several lines that have fewer than PASSAGE_WORDS."""

    def is_long(k: Column) -> Column:
        return F.coalesce(F.get(words, k) >= PASSAGE_WORDS, F.lit(False))

    def begins(k: Column) -> Column:
        now, last = F.get(marks, k)["hash"], F.get(marks, k - 1)["hash"]
        rolled = F.shiftleft(last, 1).bitwiseXOR(F.shiftrightunsigned(last, 63)).bitwiseXOR(now)
        return (k == 0) | is_long(k) | is_long(k - 1) | (F.pmod(rolled, F.lit(BOUNDARY_EVERY)) == 0)

    def cut(first: Column) -> Column:
        def span(start: Column, k: Column) -> Column:
            end, later = (F.coalesce(F.get(first, k + n), F.size(words)) for n in (1, 2))
            short = (end - start == 1) & ~is_long(start)
            from_before = short & (end == F.size(words)) & ~is_long(start - 1)
            begin = F.when(from_before, F.coalesce(F.get(first, k - 1), start)).otherwise(start)
            return _span(begin, F.when(short & ~is_long(end), later).otherwise(end) - begin)

        def counts(span: Column) -> Column:
            inside = F.slice(words, span["first"] + 1, span["n_lines"])
            return (span["n_lines"] > 1) & (F.aggregate(inside, F.lit(0), lambda a, b: a + b) < PASSAGE_WORDS)

        return F.filter(F.transform(first, span), counts)

    return _with(F.filter(F.transform(words, lambda _, k: k), begins), cut)


def passages(text: Column) -> Column:
    """Array of (first, n_lines, digest) for the runs and chunks of a text that are looked for elsewhere.

    ``first`` is the number of the first line, from 0. Blank lines are passed over: they
    begin and end no passage, and those inside don't tell passages apart.
    """

    def mark(line: Column) -> Column:
        inner_blanks = F.length(F.trim(line["text"])) - F.length(F.replace(line["text"], F.lit(" "), F.lit("")))
        return F.struct(
            line["place"].alias("place"),
            F.xxhash64(line["text"]).alias("hash"),
            (inner_blanks + 1).alias("words"),
            F.sha2(line["text"], 256).alias("digest"),
        )

    def found(marks: Column, words: Column) -> Column:
        def described(span: Column) -> Column:
            first, last = (F.get(marks, k)["place"] for k in (span["first"], span["first"] + span["n_lines"] - 1))
            digests = F.transform(F.slice(marks, span["first"] + 1, span["n_lines"]), lambda line: line["digest"])
            return F.struct(
                first.alias("first"),
                (last - first + 1).alias("n_lines"),
                F.unhex(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
            )

        return F.transform(F.concat(_runs(words), _short_chunks(marks, words)), described)

    lines = F.transform(F.split(text, "\n"), lambda line, k: F.struct(k.alias("place"), line.alias("text")))
    marks = F.transform(F.filter(lines, lambda line: F.trim(line["text"]) != ""), mark)
    return _with(marks, lambda marks: _with(F.transform(marks, lambda line: line["words"]), lambda words: found(marks, words)))


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``first`` and ``n_lines`` of every copy of a passage but its first.

    The first copy is the one with the smallest doc_id (null before all), then text
    hash and line. What overlaps it in its own text is no copy.
    """
    # The hash is computed before the passages are listed, so once for each text.
    found = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), passages(F.col("text")).alias("passages"))
    found = found.select("doc_id", "text_hash", F.explode("passages").alias("passage"))
    found = stored(found.select("doc_id", "text_hash", "passage.*").withColumn("hash", F.xxhash64("digest")), "passages")
    times = found.groupBy("hash").count().where("count > 1")
    parts = F.floor(F.col("count") / COPIES_TOGETHER).cast("int") + 1
    copies = stored(found.join(times.select("hash", parts.alias("parts")), "hash"), "repeated-passages")
    place = F.struct("doc_id", "text_hash", "first", "n_lines")
    kept = copies.groupBy("hash", "parts", "digest").agg(F.min(place).alias("kept"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    own_part = F.pmod(F.xxhash64("doc_id", "text_hash", "first"), F.col("parts")).cast("int")
    compared = copies.withColumn("part", own_part).join(
        kept.withColumn("part", every_part).drop("parts"), ["hash", "part", "digest"]
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_hash") == F.col("kept.text_hash"))
    overlaps = same_text & (F.col("first") < F.col("kept.first") + F.col("kept.n_lines"))
    return compared.where(~overlaps).select("doc_id", "text_hash", "first", "n_lines")


def _without(lines: Column, numbers: Column) -> Column:
    """The lines but those with the given numbers (from 0, in any order), copied stretch by stretch."""

    def kept(gone: Column) -> Column:
        def stretch(end: Column, k: Column) -> Column:
            begin = F.coalesce(F.get(gone, k - 1) + 1, F.lit(0))
            return F.slice(lines, begin + 1, end - begin)

        return F.flatten(F.transform(gone, stretch))

    return _with(F.array_sort(F.array_distinct(F.array_append(numbers, F.size(lines)))), kept)


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with all copies but the first of each repeated passage cut out of ``text``.

    No row goes: a document of nothing but copies keeps an empty text, and a null
    text stays null. Rows with both the same doc_id and the same text count as one
    document, and are cut alike. Other columns pass through.
    """
    removed = (
        repeated_chunks(docs)
        .distinct()
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
        .agg(F.flatten(F.collect_list(F.sequence(F.col("first"), F.col("first") + F.col("n_lines") - 1))).alias("__lines"))
    )
    joined = docs.join(removed, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__hash")), "left")
    rest = _with(F.split("text", "\n"), lambda lines: F.array_join(_without(lines, F.col("__lines")), "\n"))
    rest = _with(rest, lambda rest: F.when(F.trim(F.translate(rest, "\n", "")) == "", "").otherwise(rest))
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(rest)
    return joined.withColumn("text", text).select(docs.columns)
