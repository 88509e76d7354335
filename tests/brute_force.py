"""Reference bin-packing algorithms that place one unit at a time.

Lines are ``(id, unit weight, unit volume, quantity)`` tuples.
"""

from collections import Counter, defaultdict
from fractions import Fraction


def next_fit(lines, max_weight, max_volume) -> Counter:
    """Return next-fit unit counts per ``(line, box)``. Arithmetic uses the input sizes' type, decimal or float."""
    unit_counts = Counter()
    box = 1
    weight = 0
    volume = 0
    is_closed = False
    for line_id, unit_weight, unit_volume, qty in lines:
        needs_own_box = (
            unit_weight is None or unit_weight > max_weight or unit_volume > max_volume
        )
        for _ in range(qty):
            if (
                needs_own_box
                or is_closed
                or weight + unit_weight > max_weight
                or volume + unit_volume > max_volume
            ):
                box, weight, volume = box + 1, 0, 0
            is_closed = needs_own_box
            if not needs_own_box:
                weight = weight + unit_weight
                volume = volume + unit_volume
            unit_counts[line_id, box] += 1
    return unit_counts


def first_fit_decreasing(lines, max_weight, max_volume) -> Counter:
    def sort_key(line):
        if line[1] is None:
            return 0, 0, line[0]
        return (
            1,
            -max(
                Fraction(line[1]) / Fraction(max_weight),
                Fraction(line[2]) / Fraction(max_volume),
            ),
            line[0],
        )

    unit_counts, loads = Counter(), []
    for line_id, weight, volume, qty in sorted(lines, key=sort_key):
        weight = max_weight + 1 if weight is None else weight
        for _ in range(qty):
            candidates = (
                i
                for i, (w, v) in enumerate(loads)
                if w + weight <= max_weight and v + volume <= max_volume
            )
            box_index = next(candidates, len(loads))
            if box_index == len(loads):
                loads.append((0, 0))
            loads[box_index] = (
                loads[box_index][0] + weight,
                loads[box_index][1] + volume,
            )
            unit_counts[line_id, box_index + 1] += 1
    return unit_counts


def pack_each_group(
    pack_lines: list[dict], pack_fn, convert=lambda value: value
) -> Counter:
    """Pack each group of numbered pack lines into small totes with ``pack_fn``, applying ``convert`` to the sizes."""
    groups = defaultdict(list)
    for row in sorted(pack_lines, key=lambda row: row["pack_order"]):
        weight = (
            row["unit_weight_kg"]
            if row["unit_weight_kg"] is None
            else convert(Fraction(row["unit_weight_kg"]))
        )
        line = (
            row["line_id"],
            weight,
            convert(Fraction(row["unit_volume_m3"])),
            row["qty"],
        )
        groups[row["work_date"], row["store_id"], row["category"]].append(line)
    unit_counts = Counter()
    for lines in groups.values():
        unit_counts.update(
            pack_fn(lines, convert(Fraction(22)), convert(Fraction("0.035")))
        )
    return unit_counts
