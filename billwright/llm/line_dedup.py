"""Corpus-wide removal of exact and near-duplicate lines.

Candidates come from the partition join of Li, Deng, Wang and Feng, "Pass-Join" (2011): if a line is
split into k + 1 segments, any line within k edits contains one of those segments at a nearby
offset. The join shuffles only hashes, and text is fetched only for the candidates.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import accumulate, combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.errors import ConfigurationError
from billwright.functions.columns import aliased_columns
from billwright.llm.edit_distance import banded_distance, bigram_sketch
from billwright.llm.frames import DOCUMENT_KEY, checkpoint, pack_rows, unpack_rows
from billwright.operators.joins import lookup_join, get_shuffle_partitions

_LINES = r"split(row.text, '\n')"
_IS_BLANK = r"btrim({}, ' \t\r') = ''".format
_MAX_SUPPORTED_DISTANCE = 4


class Probe(NamedTuple):
    """A substring position to match against a segment of lines ``gap`` characters shorter."""

    gap: int
    segment: int
    shift: int

    @property
    def own(self) -> bool:
        """Whether this is one of the line's own segments, under which it is indexed."""
        return self.gap == self.shift == 0


def dedupe_lines(
    docs: DataFrame,
    *,
    max_edits: int = 2,
    full_length: int = 16,
    bucket_lines: int = 2000,
) -> DataFrame:
    """Remove each line of ``text`` that is within the edit distance threshold of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the document.
    A few edits can turn a short line into an unrelated one, so the threshold scales with the length
    of the shorter line: ``max_edits`` at ``full_length`` characters or more, and proportionally
    less below that, rounded down. The defaults allow one edit from 8 characters and two from 16.
    Set ``full_length`` to 1 for a constant threshold. Blank lines are always kept. Adds ``n_lines``
    (the number of non-blank lines) and ``n_removed``.

    ``bucket_lines`` does not affect recall: when more distinct lines than that share a segment, the
    bucket is repeatedly split on finer segments instead of being compared pairwise. Splitting stops
    at single characters, so buckets of very short lines may exceed the limit.

    Null text stays null, and a document with all its lines removed is kept with empty text.
    Null ids sort first, and documents that share an id are ordered by a hash of their text. Rows
    with the same id and text are treated as one document and get the same result. Empty input
    returns an empty result.
    """
    if (
        not 1 <= max_edits <= _MAX_SUPPORTED_DISTANCE
        or full_length < 1
        or bucket_lines < 2
    ):
        raise ConfigurationError(
            f"max_edits must be from 1 to {_MAX_SUPPORTED_DISTANCE}, full_length at least 1, "
            "and bucket_lines at least 2"
        )
    rows = pack_rows(docs, doc=DOCUMENT_KEY)
    documents = checkpoint(rows.select("doc"))
    lines = _distinct_lines(rows, max_edits, full_length)
    entries = _shared_segments(lines, max_edits, full_length)
    candidates = lines.join(
        entries.select("line").distinct().hint("shuffle_hash"), "line"
    )
    texts = _fetch_texts(rows, candidates, documents)
    duplicate_dfs = []
    for edits in range(1, max_edits + 1):
        min_allowed, max_allowed = (
            _allowed_edits(f"length - {gap}", max_edits, full_length)
            for gap in (edits, 0)
        )
        eligible = texts.filter(f"{edits} BETWEEN {min_allowed} AND {max_allowed}")
        duplicate_dfs += _find_near_duplicate_lines(
            entries.filter(f"edits = {edits}"), eligible, edits, bucket_lines
        )
    near_duplicates = checkpoint(reduce(DataFrame.union, duplicate_dfs).distinct())

    retained_lines = checkpoint(
        lines.join(near_duplicates.hint("shuffle_hash"), "line", "left_anti")
        .groupBy("place.doc")
        .agg(*aliased_columns(kept="sort_array(collect_list(place.number))"))
    )
    blank_indices = f"filter(transform(lines, (line, n) -> IF({_IS_BLANK('line')}, n, -1)), n -> n >= 0)"
    deduplicated = (
        lookup_join(rows, retained_lines, ["doc"], "left", profile=documents)
        .selectExpr("row", f"{_LINES} AS lines", "coalesce(kept, array()) AS kept")
        .selectExpr("*", f"{blank_indices} AS blank")
        .selectExpr(
            "row",
            r"array_join(transform(sort_array(concat(kept, blank)), n -> lines[n]), '\n') AS text",
            "CAST(coalesce(array_size(lines) - array_size(blank), 0) AS BIGINT) AS n_lines",
            "n_lines - size(kept) AS n_removed",
        )
    )
    return unpack_rows(deduplicated, "text", "n_lines", "n_removed")


def generate_probes(max_edits: int) -> list[Probe]:
    """Return the minimal set of probes that finds every near duplicate of equal or shorter length.

    At least one matching segment is preceded by no more edits than segments, and likewise followed
    by no more edits than segments.
    """
    return [
        Probe(gap, segment, shift)
        for gap, segment in product(range(max_edits + 1), repeat=2)
        for shift in range(-segment, segment + 1)
        if abs(gap - shift) <= max_edits - segment
    ]


def _allowed_edits(length: str, max_edits: int, full_length: int) -> str:
    """Return SQL for the edit distance threshold when the shorter line has the given ``length``."""
    return (
        f"least(greatest({length}, 0) * {max_edits} DIV {full_length:d}, {max_edits})"
    )


def _distinct_lines(rows: DataFrame, max_edits: int, full_length: int) -> DataFrame:
    """Return each distinct line's id (``line``), ``length``, first ``place`` and probe keys."""
    keys = {}
    for probe_idx, (gap, segment, shift) in enumerate(generate_probes(max_edits)):
        edits = _allowed_edits(f"length - {gap}", max_edits, full_length)
        start, end = (
            f"(length - {gap}) * {n} DIV ({edits} + 1)" for n in (segment, segment + 1)
        )
        segment_expr = (
            f"substr(wide, 4 * ({start} + {shift}) + 1, 4 * ({end} - {start}))"
        )
        keys[f"key_{probe_idx}"] = (
            f"xxhash64(length - {gap}, {segment}, {segment_expr})"
        )
    # UTF-32 uses four bytes per character, so a segment can be sliced without scanning the line.
    occurrences = (
        rows.selectExpr("doc", f"posexplode({_LINES}) AS (number, text)")
        .filter(f"NOT {_IS_BLANK('text')}")
        .selectExpr(
            "struct(doc, number) AS place",
            "unhex(md5(text)) AS digest",
            "encode(text, 'UTF-32') AS wide",
        )
        .selectExpr("*", "length(wide) DIV 4 AS length")
        .select("digest", "place", "length", *aliased_columns(**keys))
    )
    return checkpoint(
        occurrences.groupBy("digest")
        .agg(
            *aliased_columns(
                place="min(place)",
                **{name: f"first({name})" for name in ["length", *keys]},
            )
        )
        .selectExpr("monotonically_increasing_id() AS line", "place", "length", *keys)
    )


def _shared_segments(lines: DataFrame, max_edits: int, full_length: int) -> DataFrame:
    """Return the entries of the segment index buckets that contain at least two lines.

    Each entry has the bucket ``key``, the ``line`` id, the length difference from the bucket's
    indexed lines (``gap``), whether the line is itself indexed there (``own``), the indexed lines'
    edit distance threshold (``edits``), and the segments that may still contain edits (``open``).
    """
    threshold_expr = _allowed_edits("length - gap", max_edits, full_length)
    # The smallest edit threshold that requires each probe. All larger thresholds require it too.
    min_thresholds = {
        probe: edits
        for edits in range(max_edits, 0, -1)
        for probe in generate_probes(edits)
    }

    def build_entries(own: bool) -> DataFrame:
        probe_structs = ", ".join(
            f"struct(key_{probe_idx} AS key, {probe.gap} AS gap, {probe.segment} AS segment, "
            f"{min_thresholds[probe]} AS needed_from)"
            for probe_idx, probe in enumerate(generate_probes(max_edits))
            if probe.own == own
        )
        return (
            lines.selectExpr("line", "length", f"inline(array({probe_structs}))")
            .selectExpr("*", f"CAST({threshold_expr} AS INT) AS edits")
            .filter("edits >= needed_from")
            .select("key", "line", "gap", "edits", "segment")
        )

    index = checkpoint(
        build_entries(own=True)
        .groupBy("key")
        .agg(*aliased_columns(shared="count(*) > 1"))
    )
    probe_hits = checkpoint(
        lookup_join(build_entries(own=False), index, ["key"], "left_semi")
    )
    shared_keys = checkpoint(
        index.filter("shared").select("key").union(probe_hits.select("key")).distinct()
    )
    indexed_entries = lookup_join(
        build_entries(own=True), shared_keys, ["key"], "left_semi"
    )
    return checkpoint(
        indexed_entries.withColumn("own", F.lit(True))
        .unionByName(probe_hits.withColumn("own", F.lit(False)))
        .selectExpr(
            *("key", "line", "gap", "own", "edits"),
            "array_remove(sequence(0, edits), segment) AS open",
        )
    )


def _fetch_texts(rows: DataFrame, lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ``line``, ``place``, ``length``, ``text`` and ``sketch`` of the given lines."""
    lines_by_doc = checkpoint(
        lines.groupBy("place.doc").agg(
            *aliased_columns(wanted="collect_list(struct(line, place, length))")
        )
    )
    extract_expr = "transform(wanted, w -> struct(w.line, w.place, w.length, lines[w.place.number]))"
    return checkpoint(
        lookup_join(rows, lines_by_doc, ["doc"], profile=documents)
        .selectExpr(f"inline(transform(array({_LINES}), lines -> {extract_expr})[0])")
        .toDF("line", "place", "length", "text")
        .dropDuplicates(["line"])
        .selectExpr("*", f"{bigram_sketch('text')} AS sketch")
    )


def _find_near_duplicate_lines(
    entries: DataFrame, texts: DataFrame, max_edits: int, bucket_lines: int
) -> list[DataFrame]:
    """Return near-duplicate lines, one DataFrame per pass. Oversized buckets are split first."""
    duplicate_dfs = []
    num_segments = max_edits + 1
    while True:
        # Once segments are single characters, bucket size is bounded by the alphabet.
        oversized_buckets = checkpoint(
            entries.join(texts.select("line", "length").hint("merge"), "line")
            .filter(f"length - gap > {num_segments}")
            .groupBy("key")
            .count()
            .filter(f"count > {bucket_lines:d}")
        )
        entries_to_verify = lookup_join(
            entries, oversized_buckets, ["key"], "left_anti"
        )
        duplicate_dfs.append(
            _verify(entries_to_verify.join(texts.hint("merge"), "line"), max_edits)
        )
        if oversized_buckets.isEmpty():
            return duplicate_dfs
        num_segments *= 2
        entries_to_refine = lookup_join(
            entries, oversized_buckets, ["key"], "left_semi"
        )
        entries = checkpoint(
            _refine_buckets(entries_to_refine, texts, max_edits, num_segments)
        )


def _verify(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return each ``line`` within ``max_edits`` of at least one earlier line in its bucket."""
    join_condition = f"""
        later.key = earlier.key
        AND (later.own OR earlier.own)
        AND bit_count(later.sketch ^ earlier.sketch) <= {4 * max_edits}
        AND earlier.place < later.place
        AND {banded_distance("later.text", "earlier.text", max_edits)} <= {max_edits}
    """
    buckets = entries.repartition(get_shuffle_partitions(entries), "key")
    earlier = buckets.hint("merge").alias("earlier")
    return (
        buckets.alias("later")
        .join(earlier, F.expr(join_condition), "left_semi")
        .select("line")
    )


def _refine_buckets(
    entries: DataFrame, texts: DataFrame, max_edits: int, num_segments: int
) -> DataFrame:
    """Split buckets by halving every open segment, and return the entries of the new buckets.

    The edits between two near duplicates fall in at most ``max_edits`` of the halves. Each
    combination of that many halves therefore stays open in a new bucket, keyed on the rest of the
    line. A probing line tries every possible change in the lengths of the open halves.
    """
    open_combinations = _sql_array(
        _sql_array(f"2 * open[{half // 2}] + {half % 2}" for half in halves)
        for halves in combinations(range(2 * max_edits), max_edits)
    )
    shift_lists = _sql_array(
        _sql_array(accumulate(length_deltas, initial=0))
        for length_deltas in product(range(-max_edits, max_edits + 1), repeat=max_edits)
        if sum(map(abs, length_deltas)) <= max_edits
    )
    boundary_expr = f"(length - gap) * ({{}}) DIV {num_segments}".format
    starts = ["0", *(boundary_expr(f"open[{n}] + 1") for n in range(max_edits))]
    ends = [*(boundary_expr(f"open[{n}]") for n in range(max_edits)), "length - gap"]
    fixed_parts = ", ".join(
        f"substr(text, {start} + shifts[{n}] + 1, {end} - {start})"
        for n, (start, end) in enumerate(zip(starts, ends, strict=True))
    )
    return (
        entries.selectExpr("line", "gap", f"explode({open_combinations}) AS open")
        .distinct()
        .join(texts.hint("merge"), "line")
        .selectExpr(
            "*", f"explode(filter({shift_lists}, s -> s[{max_edits}] = gap)) AS shifts"
        )
        .groupBy(
            *aliased_columns(key=f"xxhash64(length - gap, open, {fixed_parts})"),
            "line",
            "gap",
            "open",
        )
        .agg(*aliased_columns(own="any(forall(shifts, s -> s = 0))"))
    )


def _sql_array(members: Iterable) -> str:
    return f"array({', '.join(map(str, members))})"
