"""Removing lines that repeat an earlier line but for a few edits, with built-in functions only.

A line is cut into one more segment than the edits allowed, so a line that is near it holds one of
those segments untouched, at almost the same place. Segments are indexed by their number and by the
length class of their line. Every line probes that index with its own substrings at those places,
and the lines that meet are verified by banded bit-parallel edit distance.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.predicates import all_of
from studyloom.llm.corpus import deduplicate_by_id
from studyloom.llm.lines import (
    to_code_points,
    count_code_points,
    slice_code_points,
    within_edit_distance,
    remove_lines,
)
from studyloom.llm.steps import checkpoint, checkpoint_result, salted_join_totals
from studyloom.operators.projection import with_columns_evaluated_once

# Lines of one length class are cut alike. It is wider than twice the edits, so that the lines near
# a given one lie in two classes at most. Short lines are cut by their exact length instead, since
# shorter segments would be shared by too many.
_CLASS_WIDTH = 16
_TRIM_CHARS = " \t\v\f\r"
_LINE_KEY = ["doc_id", "line_no"]


@dataclass(frozen=True)
class LineMatchSettings:
    """When two lines are the same but for noise.

    Two lines may be ``max_edits`` apart if the longer has ``min_length`` characters. Below that the
    edits shrink in proportion, rounded down, since a few would make another sentence of a short
    line. ``block_lines`` changes no result: it is how many of the lines that share a segment are
    indexed in one task.
    """

    max_edits: int = 2
    min_length: int = 32
    block_lines: int = 256


def remove_repeated_lines(
    docs: DataFrame, matching: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Remove every line that matches an earlier one: in a smaller ``doc_id``, or above it.

    Lines are judged on the input, without the white space at their ends. Blank lines stay. Returns
    ``doc_id``, the ``text`` that is left, ``n_lines`` that are not blank, and the numbers of the
    ``removed_lines``, from 0. A null text stays null and has no lines. Null and repeated ids are
    settled by ``one_row_per_id``.
    """
    docs = deduplicate_by_id(docs)
    originals = checkpoint_result(
        docs.sparkSession, lambda: _find_first_occurrences(docs, matching)
    )
    numbers = F.transform(
        _split_lines(), lambda line, number: F.when(_trim(line) != "", number)
    )
    numbered = docs.join(originals, "doc_id", "left").withColumn(
        "all", F.array_compact(numbers)
    )
    removed = F.array_except("all", F.coalesce("originals", F.array()))
    return numbered.withColumn("removed_lines", removed).select(
        "doc_id",
        remove_lines(F.col("text"), F.col("removed_lines")).alias("text"),
        F.size("all").cast("long").alias("n_lines"),
        "removed_lines",
    )


def _find_first_occurrences(docs: DataFrame, matching: LineMatchSettings) -> DataFrame:
    """Per document, the numbers of the lines that match no earlier one."""
    lines = docs.select("doc_id", F.posexplode(_split_lines()).alias("line_no", "line"))
    lines = with_columns_evaluated_once(lines, {"line": _trim(F.col("line"))}).filter(
        F.col("line") != ""
    )
    # Equal lines fall together here, before the shuffle, and only their 128-bit hash travels.
    firsts = checkpoint(
        _with_segment_keys(lines, matching)
        .select(
            F.xxhash64("line").alias("high"),
            F.xxhash64("length", "line").alias("low"),
            F.struct(*_LINE_KEY, "keys", "n_entries").alias("first"),
        )
        .groupBy("high", "low")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    near = _find_near_duplicate_lines(
        _find_candidate_matches(firsts, lines, matching), matching
    )
    originals = firsts.join(near, _LINE_KEY, "left_anti")
    return originals.groupBy("doc_id").agg(F.collect_list("line_no").alias("originals"))


def _with_segment_keys(lines: DataFrame, matching: LineMatchSettings) -> DataFrame:
    """Add the ``keys`` that a line probes. The first ``n_entries`` are also its own entries."""
    most, length = matching.max_edits, F.col("length")

    def reach(line_length: Column) -> Column:
        """The most edits between a line and any match, which may be longer by as many."""
        edits = line_length * most / max(matching.min_length - most, 1)
        return F.least(edits.cast("int"), F.lit(most))

    def cut(gap: int) -> Column:
        """How a line longer by ``gap`` is cut, or null if it cannot be a near match."""
        other, edits = length + gap, reach(length + gap)
        in_class = F.greatest(other - other % _CLASS_WIDTH, F.lit(matching.min_length))
        size = (F.least(other, in_class) / (edits + 1)).cast("int")
        is_near = F.least(edits, reach(length)) >= max(abs(gap), 1)
        return F.when(is_near, F.struct(edits.alias("edits"), size.alias("size")))

    def probes(way: Column) -> Column:
        return _switch_on_edits(
            way["edits"], most, lambda edits: _segment_keys(way["size"], edits)
        )

    gaps = sorted(range(-most, most + 1), key=abs)
    cuts = F.array_distinct(F.array_compact(F.array(*map(cut, gaps))))
    keys = F.array_distinct(F.flatten(F.transform(cuts, probes)))
    encoded = with_columns_evaluated_once(
        lines, {"points": to_code_points(F.col("line"))}
    )
    measured = encoded.withColumn("length", count_code_points(F.col("points")))
    return measured.withColumns({"keys": keys, "n_entries": reach(length) + 1})


def _segment_keys(size: Column, edits: int) -> Column:
    """A line's probes for lines that are cut for ``edits``, the unshifted ones first."""
    # Some segment is untouched and has no more edits before or after it than segments. So a segment
    # that is placed from the nearer end of the line moves by at most its distance from that end.
    reaches = [(segment, min(segment, edits - segment)) for segment in range(edits + 1)]
    places = [
        (segment, shift) for segment, far in reaches for shift in range(-far, far + 1)
    ]
    places.sort(key=lambda place: place[1] != 0)

    def key(segment: int, shift: int) -> Column:
        from_start = segment <= edits - segment
        start = (
            size * segment
            if from_start
            else F.col("length") - size * (edits + 1 - segment)
        )
        return F.xxhash64(
            F.lit(segment), slice_code_points(F.col("points"), start + shift, size)
        )

    return F.array(*(key(*place) for place in places))


def _switch_on_edits(
    edits: Column, most: int, value: Callable[[int], Column]
) -> Column:
    """Choose among expressions that are each built for a fixed number of edits."""
    return F.coalesce(
        *(F.when(edits == count, value(count)) for count in range(most, -1, -1))
    )


def _find_candidate_matches(
    firsts: DataFrame, lines: DataFrame, matching: LineMatchSettings
) -> DataFrame:
    """The probes that find another line in the index, and what they find, with their texts."""
    probes = firsts.select(
        *_LINE_KEY, "n_entries", F.posexplode("keys").alias("rank", "key")
    ).select(*_LINE_KEY, "key", (F.col("rank") < F.col("n_entries")).alias("indexed"))
    blocks = F.ceil(F.count_if("indexed") / matching.block_lines)
    shared = checkpoint(
        probes.groupBy("key")
        .agg(F.count("*").alias("n_rows"), blocks.alias("n_blocks"))
        .filter((F.col("n_rows") > 1) & (F.col("n_blocks") > 0))
    )
    meeting = salted_join_totals(probes, shared, "key", _LINE_KEY).join(
        lines, _LINE_KEY
    )
    return checkpoint(
        meeting.withColumn("block", F.pmod(F.xxhash64(*_LINE_KEY), "n_blocks"))
    )


def _find_near_duplicate_lines(
    meeting: DataFrame, matching: LineMatchSettings
) -> DataFrame:
    """The places of the lines that have an earlier near line. No pairs are formed.

    A line tries its own block of a key first, which settles almost all of a crowd of near lines.
    Only those that are left go on to the other blocks.
    """
    index = meeting.filter("indexed")
    found = checkpoint(_filter_with_earlier_match(meeting, index, matching))
    unsettled = meeting.filter(F.col("n_blocks") > 1).join(
        found, _LINE_KEY, "left_anti"
    )
    other_blocks = F.array_remove(
        F.sequence(F.lit(0), F.col("n_blocks") - 1), F.col("block")
    )
    further = unsettled.withColumn("block", F.explode(other_blocks))
    return found.union(
        _filter_with_earlier_match(
            further, index.filter(F.col("n_blocks") > 1), matching
        )
    )


def _filter_with_earlier_match(
    probes: DataFrame, index: DataFrame, matching: LineMatchSettings
) -> DataFrame:
    def side(rows: DataFrame, name: str) -> DataFrame:
        length = F.length("line").alias("length")
        place = F.struct(*_LINE_KEY).alias("place")
        return rows.select("key", "block", "line", length, place).alias(name)

    most = matching.max_edits
    longer = F.greatest("probe.length", "entry.length")
    allowed = F.least(
        (longer * most / max(matching.min_length, 1)).cast("int"), F.lit(most)
    )
    texts = F.col("probe.line"), F.col("entry.line")
    matches = [
        F.col("probe.key") == F.col("entry.key"),
        F.col("probe.block") == F.col("entry.block"),
        F.abs(F.col("probe.length") - F.col("entry.length")) <= allowed,
        F.col("entry.place") < F.col("probe.place"),
        _switch_on_edits(
            allowed, most, lambda edits: within_edit_distance(*texts, edits)
        ),
    ]
    return (
        side(probes, "probe")
        .join(side(index, "entry"), matches, "left_semi")
        .select("place.*")
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _trim(line: Column) -> Column:
    """Trimming by a set of characters walks the whole line, so it is done only where needed."""
    bare = all_of(
        ~line.startswith(space) & ~line.endswith(space) for space in _TRIM_CHARS
    )
    return F.when(bare, line).otherwise(F.btrim(line, F.lit(_TRIM_CHARS)))
