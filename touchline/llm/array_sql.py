"""SQL expression builders for per-row array operations."""

_SCAN_BLOCK_SIZE = 128


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings that are evaluated once, in order. A binding shadows any column of the same name.

    Spark does not eliminate common subexpressions inside lambdas, so each value is bound as a lambda argument.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine: str = "{} + {}", neutral: str = "0") -> str:
    """Build a SQL expression for the inclusive prefix scan of an array using ``combine``.

    Appending copies the array, so the scan runs in blocks to stay fast on long arrays.
    """

    def build_scan_expr(array: str, element: str) -> str:
        merge_expr = combine.format("element_at(so_far, -1)", element)
        return f"aggregate({array}, array({neutral}), (so_far, next) -> array_append(so_far, {merge_expr}))"

    offset_scan = f"transform(slice(block, 2, {_SCAN_BLOCK_SIZE}), partial -> {combine.format('carried[number]', 'partial')})"
    block_scan = build_scan_expr(
        f"slice(elements, number * {_SCAN_BLOCK_SIZE} + 1, {_SCAN_BLOCK_SIZE})", "next"
    )
    return let(
        f"flatten(transform(blocks, (block, number) -> {offset_scan}))",
        elements=values,
        blocks=f"transform(sequence(0, int(size(elements) / {_SCAN_BLOCK_SIZE})), number -> {block_scan})",
        carried=build_scan_expr("blocks", "element_at(next, -1)"),
    )
