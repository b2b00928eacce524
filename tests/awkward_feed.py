"""A small feed of edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, time, timedelta
from math import inf, nan

from tests.feed import HEADER, make_csv_line, day, make_file_rows, make_history_row

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    " S1",
    "s1",
    "S1 ",
    '"S1"',
    "Ｓ1",
    "é",
    "e\u0301",
    "\U0001f600",
    "x" * 3000,
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "1/1/2024",
        "01/01/2024 ",
        "01/01/2024\n",
        "2024-01-01",
        "31/02/2024",
        "29/02/2023",
    ),
    *("00/00/0000", "01/01/0000", "٠١/٠١/٢٠٢٤", "it's", "a\\b, 'c': {d}", "\x00\u2028"),
    *(
        "01/01/1970",
        "31/12/1969",
        "10/10/1582",
        "29/02/2024",
        "10/03/2024",
        "03/11/2024",
    ),
]
VALID_NUMBERS = [
    "1e3",
    "+2",
    "-3",
    ".5",
    "5.",
    " 0.71 ",
    "2.5E-1",
    "-0",
    "007",
    "1e-999",
]
INVALID_NUMBERS = [
    *(
        "",
        " ",
        "n/a",
        "1_000",
        "NaN",
        "nan",
        "inf",
        "-Infinity",
        "1e999",
        "9" * 400,
        "1.5d",
        "2f",
    ),
    *("0x1p3", "1.2.3", "1 2", "\t1", "1\r", "1e", "e1", ".", "-", "+-1", "٣", '"1"'),
]


def build_edge_case_tables():
    """Return the rows of all five tables, keyed by table name."""
    return {
        "usage_history": _build_history_rows(random.Random(7)),
        **_build_landing_tables(),
    }


def _build_history_rows(rng):
    rows = []

    def add_row(service, usage_day, direction, **columns):
        arrival_date = (
            day(usage_day + rng.choice([1, 1, 1, 1, 0, -1, 9]))
            if isinstance(usage_day, int)
            else day(3)
        )
        defaults = {
            "peak": float(rng.choice([0, 999, 1000, 1001, 2000, 9000, 11000, 100000])),
            "offpeak": float(rng.randint(0, 4000)),
            # Multiples of 0.25 sum exactly as floats, so ties do not depend on summation order.
            "mb": [rng.randint(0, 400) / 4 for _ in range(24)],
            "loaded_at": datetime.combine(
                arrival_date, time(11, 15, rng.randint(0, 2), rng.randint(0, 1))
            ),
        }
        rows.append(
            make_history_row(
                service,
                usage_day,
                direction,
                **(defaults | columns),
                record_id=len(rows) - 50,
            )
        )

    for usage_day in range(-34, 36):
        for direction in ("UL", "DL"):
            if (usage_day, direction) == (4, "UL"):
                continue
            for service in ("S1", "S2", "S3", "S4"):
                if rng.random() < 0.85 and not (service == "S4" and 0 < usage_day < 16):
                    add_row(service, usage_day, direction)
            for _ in range(3):
                add_row("HOT", usage_day, direction)

    for direction in ("UL", "DL"):
        for service in EDGE_CASE_IDS:
            add_row(service, 2, direction, mb=8.0)
        for raw_date in EDGE_CASE_DATES:
            add_row("S1", raw_date, direction, mb=[0.0] * 9 + [2.5] * 15)
        for invalid_value in (None, nan, inf, -inf):
            add_row("S2", 3, direction, peak=invalid_value)
            for num_invalid in (1, 3, 4):
                add_row(
                    "S2",
                    30,
                    direction,
                    mb=[invalid_value] * num_invalid + [5.0] * (24 - num_invalid),
                )
        add_row("S3", 20, direction, mb=9000.0, peak=4294967.0)
        add_row("NEGATIVE", 100, direction, mb=-1.0, peak=-5.0, offpeak=-20.0)
        add_row(None, 200, direction)
        add_row("REFUND", 5, direction, mb=3000.0)
        add_row("REFUND", 2, direction, mb=-2900.0)

    for name in (
        "export.csv",
        "a_b.csv",
        "dir_x_UL_y/a_b_ul_1.csv",
        "A_B_UL.csv",
        "a/A_B_UL",
        "__",
        "",
    ):
        add_row("S1", 6, "DL", file_name=name, peak_ul_kbps=1.0, offpeak_ul_kbps=2.0)
    for name in ("2024_01_04_0.csv", "2024_01_04_1.csv", "2024_02_30_0.csv"):
        add_row("S1", 7, "DL", file_name=f"AAA1_IPV4_DL_{name}")
    for usage_day in (1, 2, 3, 4, 6, 7, 29, 30, 31, 32):
        add_row(
            "STUCK",
            usage_day,
            "DL",
            mb=[-0.0 if usage_day % 2 else 0.0] + [1.25] * 23,
            peak=10.0,
            offpeak=21.0,
        )
        add_row(
            "SILENT",
            usage_day,
            "UL",
            mb=[0.0] * 20 + [float(usage_day == 2)] + [-0.0] * 3,
        )
    add_row("STUCK", 31, "DL", loaded_at=datetime(2024, 3, 1))
    for link_index in range(12):
        for service in (f"CHAIN{link_index:02d}", f"CHAIN{link_index + 1:02d}"):
            add_row(
                service,
                link_index,
                "UL",
                peak=7.0,
                offpeak=8.0,
                mb=[3.0] * 12 + [0.0] * 12,
            )

    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _build_landing_tables():
    valid = [
        make_csv_line(f"S{n}", f"0{n % 2 + 1}/02/2024", mb=n / 4) for n in range(6)
    ]
    valid_edge_cases = [
        *(make_csv_line(mb_usage_03=number) for number in VALID_NUMBERS),
        *(
            "",
            "   ",
            make_csv_line("", ""),
            make_csv_line("#1", "it's"),
            make_csv_line('"é', " a\\b "),
        ),
        *(
            make_csv_line() + ",surplus",
            make_csv_line() + "," * 30_000,
            valid[0],
            valid[0],
        ),
    ]
    invalid = [
        *(make_csv_line(mb_usage_23=number) for number in INVALID_NUMBERS),
        *(
            "\t",
            ",",
            "S1",
            HEADER,
            make_csv_line()[:-2],
            make_csv_line(unused_4='"a,b"'),
        ),
        make_csv_line(speeds=(1, "", "", 1), mb_usage_00="?"),
    ]
    ul, dl = "A_B_UL_0.csv", "A_B_DL_0.csv"
    folders = {
        "plain": {ul: valid, dl: valid[:4]},
        "odd_UL_lines": {
            ul: valid_edge_cases,
            dl: [make_csv_line(speeds=(1, 2, "n/a", ""))],
        },
        "a b+c%20:[1]{2}*": {"x y_+%_UL_.csv": valid[:2], "_B_DL_0.csv": valid[:3]},
        "header_only": {ul: [], dl: valid[:1]},
        "not_csv": {"A_B_UL_0.txt": valid, "A_B_DL_0.CSV": valid},
        "bad_upload": {ul: valid + invalid, dl: valid},
        "bad_download": {ul: valid, dl: invalid},
        "lonely": {ul: valid + invalid},
        "shards": {
            ul: valid,
            dl: valid[:3] + valid[:1],
            "A_B_DL_1.csv": valid[2:] + valid[:1],
        },
        "two_uploads": {
            ul: valid + valid[:1],
            "A_B_UL_1.csv": valid[::-1] + valid[1:2],
        },
        "misnamed": {"A_B_UL.csv": valid, "FULL_B_DL_0.csv": valid},
        "nameless": {ul: valid, "DL.csv": valid},
        "with_notes": {ul: valid, dl: valid, "notes.txt": ["call back"]},
        "handled": {ul: valid, dl: valid},
        "half_replaced": {ul: valid, dl: valid},
        "empty": {},
        "unexpected": {dl: valid, "é_B_XX_0.csv": valid[:5]},
    }
    lines, files, deliveries = [], [], []
    for folder_index, (folder, lines_by_file) in enumerate(folders.items()):
        delivery = f"in/{folder}"
        due_at = datetime(2024, 3, 9 + folder_index // 2, 11, 15)
        if folder != "unexpected":
            deliveries.append(
                {
                    "delivery": delivery,
                    "site": f"site{folder_index % 2}",
                    "due_at": due_at,
                }
            )
        for file_index, (name, file_lines) in enumerate(lines_by_file.items()):
            path = f"{delivery}/{name}"
            landed_at = due_at + timedelta(
                microseconds=file_index * (folder_index % 3 - 1)
            )
            files.append(
                {
                    "file_path": path,
                    "delivery": delivery,
                    "size_bytes": len(file_lines),
                    "modified_at": landed_at,
                }
            )
            lines += make_file_rows(path, file_lines)

    deliveries[0]["due_at"] = datetime(2024, 3, 10, 2, 30)
    lines += lines[:2] + make_file_rows(
        "A_B_DL_headless.csv", valid[1:], header=valid[0]
    )
    lines += make_file_rows("/A_B_UL_cut.csv", valid)[2:] + make_file_rows(
        "../A_B_UL_blank.csv", valid, header=""
    )
    ledger = [
        file | {"run_stamp": "202403011115"}
        for file in files
        if "/ha" in file["delivery"]
    ]
    ledger[-1]["size_bytes"] += 1
    return {
        "usage_lines": lines,
        "landing_files": files,
        "deliveries": deliveries,
        "file_ledger": ledger + ledger[:1],
    }
