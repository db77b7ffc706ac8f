"""SQL expression builders that find and replace text spans in roughly linear time.

A span is a struct of ``start``, ``rank``, ``end``, ``kind`` and ``value``. Offsets are zero-based
code point positions, and ``end`` is exclusive. Spans sort by start and then by rank.
"""

_SCAN_CHUNK_SIZE = 256


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated only once, even inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def find_match_spans(text: str, pattern: str, kind: str, rank: int) -> str:
    """Build SQL that returns the spans of a pattern's leftmost, non-overlapping matches.

    Spark does not return match offsets, so they are computed as a prefix sum of the lengths of the
    matches and the gaps between them.
    """
    lengths = "transform(found, (hit, i) -> length(skipped[i]) + length(hit))"
    end_offsets = _prefix_scan(
        let("skipped", f"split({text}, {pattern})", lengths), "{} + {}"
    )
    span = (
        f"named_struct('start', stop - length(hit), 'rank', {rank}, 'end', stop, "
        f"'kind', '{kind}', 'value', hit)"
    )
    spans = f"if(size(found) = 0, array(), zip_with(found, {end_offsets}, (hit, stop) -> {span}))"
    return let("found", f"regexp_extract_all({text}, {pattern}, 0)", spans)


def split_around_spans(text: str, spans: str) -> str:
    """Build SQL that returns the text segments before, between and after sorted spans.

    The segment between overlapping spans is empty. Slicing uses UTF-32 because finding a code point
    offset in UTF-8 requires a scan. The UTF-32 decoder strips one leading byte order mark, so one
    is prepended to each slice.
    """
    starts = f"concat(array(0), {_running_max_end(spans)})"
    stops = f"concat(transform({spans}, span -> span.start), array(length({text})))"
    byte_slice = "substring(wide, 4 * first + 1, 4 * greatest(stop - first, 0))"
    segment = f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"
    segments = f"zip_with({starts}, {stops}, (first, stop) -> {segment})"
    split_sql = let("wide", f"encode({text}, 'UTF-32')", segments)
    return f"if(size({spans}) = 0, array({text}), {split_sql})"


def mask_spans(text: str, spans: str) -> str:
    """Build SQL that masks sorted spans with spaces, preserving all offsets."""
    boundaries = f"concat(array(0), {_running_max_end(spans)}, array(length({text})))"
    padded = f"transform({split_around_spans(text, spans)}, (gap, i) -> rpad(gap, reach[i + 1] - reach[i]))"
    return let("reach", boundaries, f"array_join({padded}, '')")


def replace_spans(text: str, spans: str, replacements: str) -> str:
    """Build SQL that substitutes the corresponding replacement for each sorted span."""
    concat_lambda = "(gap, new) -> concat(gap, nvl(new, ''))"
    return f"array_join(zip_with({split_around_spans(text, spans)}, {replacements}, {concat_lambda}), '')"


def _running_max_end(spans: str) -> str:
    """Build SQL for the running maximum of the sorted spans' end offsets."""
    return _prefix_scan(f"transform({spans}, span -> span.end)", "greatest({}, {})")


def _prefix_scan(numbers: str, combine_template: str) -> str:
    """Build SQL for the running sum or maximum of an array of non-negative numbers.

    Appending to an array copies it, so the numbers are scanned in chunks.
    """

    def scan(items: str, initial_value: str) -> str:
        next_value = combine_template.format("element_at(so_far, -1)", "item")
        return f"aggregate({items}, array({initial_value}), (so_far, item) -> so_far || array({next_value}))"

    chunks = (
        f"transform(sequence(0, int(size(numbers) / {_SCAN_CHUNK_SIZE})), "
        f"n -> slice(numbers, n * {_SCAN_CHUNK_SIZE} + 1, {_SCAN_CHUNK_SIZE}))"
    )
    chunk_total = f"aggregate(chunk, 0, (a, b) -> {combine_template.format('a', 'b')})"
    chunk_prefixes = scan(f"transform(chunks, chunk -> {chunk_total})", "0")
    chunk_scan = f"slice({scan('chunk', 'bases[n]')}, 2, {_SCAN_CHUNK_SIZE})"
    results = f"flatten(transform(chunks, (chunk, n) -> {chunk_scan}))"
    return let(
        "numbers", numbers, let("chunks", chunks, let("bases", chunk_prefixes, results))
    )
