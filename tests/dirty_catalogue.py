"""Generate a synthetic catalogue that is deliberately dirtier than real data.

Low-cardinality values with many spelling variants make collisions and ties common.
"""

import csv
import io
import random
from datetime import date, timedelta

from reelmart.schema import CSV_COLUMNS
from tests.support import make_change, make_delete_change

WORDS = [
    "Echo",
    "Echos",
    "Eco",
    "Straße",
    "Strasse",
    "STRAẞE",
    "ﬁn",
    "fin",
    "Жук",
    "霧の丘",
    "🎬",
    "～",
    "é",
    "e",
    "aab",
]
PEOPLE = [
    f"{first} {last}"
    for first in ("Ann", "Bo", "Éva", "Ян", "O'Hara", "🎬", "～")
    for last in "ABCDEFGHIJKLMNOP"
]
GENRES = [
    "Comedies",
    "Horror Movies",
    "Dramas",
    "Dark Comedies",
    "comedies",
    "TV  Dramas",
    "TV Dramas",
]
COUNTRIES = ["Avalon", "Borduria", "Éstia", "Zembla", "ZEMBLA", "Ys"]
PADDING = ["", "", "", " ", " ", "  ", "\u00a0", "\u3000", "\t"]
DATES = [
    "March 7, 2019",
    " march 07, 2019 ",
    "\tJULY  1,\t2020\u00a0",
    "December 31, 2020",
    "February 29, 2016",
    "January 2, 2023",
    "February 30, 2021",
    "Mar 7, 2019",
    "March 7,2019",
    "2019-03-07",
    "",
    None,
]
DURATIONS = ["90 min", "101 min", " 74 min ", "+7 min", "1 Season", "3 Seasons"]
DURATIONS += ["7.5 min", "90min", "9999999999 min", None]
YEAR_TEXTS = ["2019", "2019.0", " 2001", "+1993", "2.019e3"]
YEAR_TEXTS += ["2019.5", "soon", "1899", "2101", "1e30", "2_019", "", None]
FILE_NAMES = [
    "каталог_фильмов_и_сериалов_" * 9 + "январь.csv",
    "_päts 1+1%/../{x}.csv.gz",
    "",
]
INVALID_TYPES = ["movie", "Movie ", "Short", "", None]


def generate_dirty_tables(seed, size=300):
    """Generate records for all four input tables."""
    rng = random.Random(seed)
    return {
        "raw_titles": [_generate_record(rng, f"s{index}") for index in range(size)],
        "incoming_titles": [
            _generate_delivery_record(rng, 3 * index, size) for index in range(size)
        ],
        "title_changes": _generate_changes(rng, size),
        "export_lines": _generate_export_lines(rng),
    }


def _generate_delimited_list(rng, values, max_items):
    items = rng.choices([*values, ""], k=rng.choice([1, 1, 1, 2, max_items]))
    return ",".join(rng.choice(PADDING) + item + rng.choice(PADDING) for item in items)


def _generate_record(rng, show_id):
    def value_or_null(value, keep_probability):
        return value if rng.random() < keep_probability else None

    title = " ".join(rng.choices(WORDS, k=rng.choice([0, 1, 2, 2, 2, 2])))
    return {
        "show_id": show_id,
        "type": rng.choice(["Movie", "Movie", "TV Show"]),
        "title": rng.choice([title, title, title.lower(), title + " "]),
        "director": value_or_null(_generate_delimited_list(rng, PEOPLE[:40], 3), 0.85),
        "cast_members": value_or_null(
            _generate_delimited_list(rng, PEOPLE[30:50], 9), 0.9
        ),
        "country": value_or_null(_generate_delimited_list(rng, COUNTRIES, 4), 0.45),
        "date_added": rng.choice(DATES),
        "release_year": rng.choice([1900, 1993, 1997, 2019, 2019, 2019, 2021]),
        "rating": rng.choice(["13+", "18+", "All", "66 min", "2 Seasons", None]),
        "duration": rng.choice(DURATIONS),
        "listed_in": _generate_delimited_list(rng, GENRES, 4) or " ",
        "description": rng.choice(
            [
                'A "quoted", word',
                "Two\n\nlines\\",
                "cr\r\nlf\r",
                '"',
                ",",
                "plain",
                "",
                None,
            ]
        ),
    }


def _generate_delivery_record(rng, record_id, size):
    show_id = rng.choice(
        [None, "pending", *(f"s{rng.randrange(size)}" for _ in range(8))]
    )
    record = _generate_record(rng, show_id) | {
        "record_id": record_id,
        "release_year": rng.choice(YEAR_TEXTS),
    }
    dirty_overrides = [
        {"type": rng.choice(INVALID_TYPES)},
        {"title": None},
        {"listed_in": rng.choice([None, "Westerns"])},
        {"country": "Atlantis", "director": _generate_delimited_list(rng, PEOPLE, 3)},
        {"date_added": rng.choice(["February 1, 2025", "February 2, 2025"])},
        {"duration": rng.choice(["0 min", "-5 min", "1 min"])},
    ]
    return record | rng.choice(dirty_overrides + [{}] * 6)


def _generate_changes(rng, size):
    changes = []
    for change_id in range(size):
        show_id = rng.choice(
            [
                None,
                *["s1"] * 4,
                *(f"s{rng.randrange(size // 2, size + 60)}" for _ in range(15)),
            ]
        )
        time_offsets = (
            rng.randrange(12) * rng.choice([1, 20, 500]),
            rng.choice([0, 5, 1440, 1441, 9000]),
        )
        dirty_overrides = [
            {"type": rng.choice(INVALID_TYPES)},
            {"title": None},
            {"release_year": rng.choice([1899, None])},
        ]
        record = _generate_record(
            rng if rng.random() < 0.7 else random.Random(show_id or 0), show_id
        )
        upsert = (
            make_change(change_id, show_id, *time_offsets)
            | record
            | rng.choice(dirty_overrides + [{}] * 20)
        )
        deletes = [
            make_delete_change(change_id, show_id, *time_offsets),
            upsert | {"is_deleted": True},
        ]
        changes.append(rng.choice(deletes + [upsert] * 8))
    changes += rng.choices(changes, k=size // 10)
    rng.shuffle(changes)
    return changes


def _generate_export_lines(rng):
    """Generate three valid exports, a missing day, and one export for each rejection reason."""
    valid_header = list(CSV_COLUMNS)
    exports = {
        0: [
            _generate_csv_text(rng, [*valid_header, "Title", "title", ""], range(5)),
            _generate_csv_text(rng, valid_header[1:], range(5, 9)),
            "\n",
        ],
        1: [
            _generate_csv_text(rng, valid_header, range(30)),
            "\ufeff"
            + _generate_csv_text(rng, valid_header[::-1], range(30, 50), ending="\r\n"),
        ],
        2: [
            _generate_csv_text(rng, valid_header, range(9))
            + "s99,Movie,Surplus,,,,,2000,,,Dramas,,\ns98,Movie\n"
        ],
        4: [
            "\n"
            + _generate_csv_text(
                rng, valid_header, range(10, 60), quoting=csv.QUOTE_ALL
            )
            + "\n\r\n",
            _generate_csv_text(rng, valid_header, []),
        ],
        5: [
            _generate_csv_text(rng, valid_header, range(5, 40))
            + "s97,Movie,Short row,N/A,,,,2019.0,,0 min,Dramas\n"
        ],
        6: [
            _generate_csv_text(rng, valid_header, range(6)),
            _generate_csv_text(rng, valid_header, range(5, 9)),
        ],
        7: [
            _generate_csv_text(rng, valid_header, range(6))
            + 's96,Short,"None",,,,,1899,,,Dramas,\n'
        ],
    }
    lines = [
        {
            "export_date": date(2025, 1, 30) + timedelta(day_offset),
            "file_name": name,
            "line_text": line,
        }
        for day_offset, files in exports.items()
        for name, text in zip(FILE_NAMES, files)
        for line in text.split("\n")[:-1]
    ]
    numbered_lines = [
        line | {"line_id": 70_000 * (index - 50)} for index, line in enumerate(lines)
    ]
    rng.shuffle(numbered_lines)
    return numbered_lines


def _generate_csv_text(
    rng, header, numeric_ids, ending="\n", quoting=csv.QUOTE_MINIMAL
):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=ending, quoting=quoting)
    writer.writerow(header)
    for numeric_id in numeric_ids:
        record = _generate_record(
            rng if rng.random() < 0.2 else random.Random(numeric_id), f"s{numeric_id}"
        )
        record["title"] += "!"
        writer.writerow([record.get(CSV_COLUMNS.get(name)) for name in header])
    return buffer.getvalue()
