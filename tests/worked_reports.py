"""Expected summary and rankings reports for ``SAMPLE_LINES``, computed by hand."""


def _build_report_rows(sections, width):
    """Flatten sections into rows. A section is a scalar or a dict mapping items to a value or (value, flight count)."""
    rows = []
    for section_no, section in sections.items():
        entries = section if isinstance(section, dict) else {None: section}
        for position, (item, entry) in enumerate(entries.items(), 1):
            rows.append(
                (
                    section_no,
                    position,
                    item,
                    *(entry if isinstance(entry, tuple) else (entry, None)),
                )[:width]
            )
    return rows


_TRAFFIC_SECTIONS = {
    1: 8,
    2: {"AAA": 3, "BBB": 2, "CCC": 2, "DDD": 1},
    3: {"BBB": 3, "AAA": 2, "CCC": 2, "DDD": 1},
}
_SUMMARY_SECTIONS = {
    4: {"N1": 400, "N2": 400, "N3": 400, "N4": 180, "N5": None},
    5: {"N1": 100, "N2": 0, "N3": 100, "N4": 0, "N5": None},
    6: 0.771777,
    7: 0.971243,
    8: {"1": 2, "2": 2, "3": 1, "7": 3},
    9: {"1": 20 / 60, "2": 61 / 60, "3": 41 / 60, "7": 42 / 60},
    10: 50,
    11: {"XB": 75, "XA": 25},
}
_DEPARTURE_SECTIONS = {
    4: {"AAA": 62 / 3, "BBB": 31, "CCC": 20, "DDD": 0},
    6: 4,
    11: {"AAA": (2, 3), "BBB": (2, 2), "CCC": (1, 2)},
    13: {"AAA": (1, 3), "BBB": (0, 2), "CCC": (1, 2)},
    15: {"N3": 41.5, "N2": 30.5, "N1": 10},
    16: {"N4": 0, "N5": 0, "N1": 10},
}
_DURATION_SECTIONS = {
    5: {"AAA": 90, "BBB": 75, "CCC": 60, "DDD": 20},
    7: 6,
    8: 10,
    9: 4,
    10: 1,
    12: {"AAA": (2, 2), "BBB": (2, 3), "CCC": (2, 2)},
    14: {"AAA": (0, 2), "BBB": (1, 3), "CCC": (0, 2)},
    17: {"N2": 120, "N3": 90, "N1": 60},
    18: {"N5": 0, "N4": 20, "N1": 60},
}
_ARRIVAL_SECTIONS = {
    5: {"AAA": 70 / 3, "BBB": 32.5, "CCC": 17.5, "DDD": 5},
    7: 4,
    8: 8,
    9: 3,
    10: 2,
    12: {"AAA": (2, 2), "BBB": (1, 3), "DDD": (1, 1)},
    14: {"AAA": (0, 2), "BBB": (2, 3), "DDD": (0, 1)},
    17: {"N3": 45, "N2": 27.5, "N1": 12.5},
    18: {"N5": 0, "N4": 5, "N1": 12.5},
}

EXPECTED_SUMMARY = _build_report_rows(_TRAFFIC_SECTIONS | _SUMMARY_SECTIONS, width=4)
EXPECTED_RANKINGS = {
    "sched_elapsed": _build_report_rows(
        _TRAFFIC_SECTIONS | _DEPARTURE_SECTIONS | _DURATION_SECTIONS, width=5
    ),
    "arr_delay": _build_report_rows(
        _TRAFFIC_SECTIONS | _DEPARTURE_SECTIONS | _ARRIVAL_SECTIONS, width=5
    ),
}
