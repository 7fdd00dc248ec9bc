"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import datetime
from itertools import product

from tests.support.tables import make_catalog_line, make_file_rows, march_datetime

ID_BOUND = 433327840000000
BOM_HEADER = "\N{ZERO WIDTH NO-BREAK SPACE}deepSourceId"

NUMBERS = [
    "7",
    "7.",
    ".5",
    "-1.5E-3",
    "+2e2d",
    " 3f\t",
    "0x1.8p3",
    "-0X.8P1F",
    "-0.0",
    "NaN",
    "-NaN",
    "+Infinity",
]
INVALID_NUMBERS = [
    "nan",
    "inf",
    "-infinity",
    "NULL",
    "\\N",
    '"1"',
    " ",
    ".",
    "1e",
    "1.2.",
    "0x10",
    "1 2",
    "NaNd",
    "٣",
]
IDS = [
    "7",
    "07",
    "+7",
    " 7",
    "7 ",
    "-7",
    "\t7",
    "7.0",
    "",
    "x",
    "٧",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
]
KEYS = [
    *IDS,
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "A",
    "a",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    return {
        "catalog_lines": _catalog_lines(rng),
        "forced_lines": _forced_lines(rng),
        "object_lines": _object_lines(rng),
        "exposure_lines": _exposure_lines(rng),
        "csv_files": [(path, text, None) for path, text in CSV_FILES.items()],
        "csv_file_changes": _file_changes(),
        "selection_cuts": _selection_cuts(),
    }


def _catalog_lines(rng: random.Random) -> list[tuple]:
    high_ids = [ID_BOUND, ID_BOUND + 1, f"+0{ID_BOUND + 2}", 2**53 + 1]
    ras = [
        "",
        "0",
        "90",
        "9e1",
        "90.0000001",
        "359.99999",
        "360",
        "360.5",
        "1e30",
        "-Infinity",
        "1e999",
    ]
    shapes = [
        "",
        "-1",
        "0.17",
        "0.18",
        "0.175",
        "0.29",
        "-0.07",
        "1",
        repr(math.nextafter(0.17, 1)),
        "-Infinity",
    ]
    probes = [
        (359.99995, 0),
        (0.00005, 0),
        (123, -90),
        (40, 40),
        (40.00001, 40.0002),
        (200, 10.0003),
        (7, 90),
    ]
    probes += [(200 + rng.gauss(0, 2e-4), 10 + rng.gauss(0, 2e-4)) for _ in range(40)]
    return [
        *make_file_rows(
            "c/ids.csv",
            [make_catalog_line(text, "95") for text in (*IDS, *high_ids, ID_BOUND + 1)],
            march_datetime(2),
        ),
        *make_file_rows(
            "c/ra s.csv",
            [
                make_catalog_line(ID_BOUND + 3, text)
                for text in (*ras, *NUMBERS, *INVALID_NUMBERS)
            ],
        ),
        *make_file_rows(
            "c/shapes.csv",
            [
                make_catalog_line(7, "350", text)
                for text in (*shapes, *NUMBERS, *INVALID_NUMBERS)
            ],
        ),
        *make_file_rows(
            "c/decls.csv",
            [
                make_catalog_line(8, others={2: "", 5: text})
                for text in ("", "a;b", *INVALID_NUMBERS)
            ],
        ),
        *make_file_rows(
            "c/widths.csv",
            [
                make_catalog_line(ID_BOUND + 4, shape="", width=n)
                for n in (1, 2, 4, 5, 54, 55, 80)
            ],
        ),
        *make_file_rows(
            "c/junk.csv",
            [
                "",
                "",
                "objectId,name,ra",
                "1\t2\t3",
                make_catalog_line(others={2: '"a,b"'}),
            ],
            march_datetime(9),
        ),
        *make_file_rows(
            "c/probes.csv",
            [make_catalog_line(9, ra, others={5: decl}) for ra, decl in probes],
            march_datetime(30),
        ),
    ]


def _forced_lines(rng: random.Random) -> list[tuple]:
    hot_key_lines = [
        f"hot;{n // 3};{rng.gauss(5000, 40):.1f};10;0" for n in range(1500)
    ]
    slow_converging = [
        f"slow;{n};{flux};1"
        for n, flux in enumerate([0] * 30 + [4**n for n in range(14)])
    ]
    high_precision = [f"bright;{n};{2**30 + n / 8};0.015625" for n in range(9)]
    return [
        *make_file_rows(
            "f/marked.csv", [f"{BOM_HEADER};exposure;psfFlux"], march_datetime(5)
        ),
        *make_file_rows(
            "f/hot.csv",
            [*hot_key_lines, "hot;9;90000;10", *["copies;1;0.1;1"] * 90],
            march_datetime(13),
        ),
        *make_file_rows(
            "f/keys.csv",
            [f"{key};{n};{1000 + n};5" for n, key in enumerate(KEYS)],
            march_datetime(16),
        ),
        *make_file_rows(
            "f/fluxes.csv",
            [f"7;1;{text};1" for text in ("", *NUMBERS, *INVALID_NUMBERS)],
            march_datetime(15, 23),
        ),
        *make_file_rows(
            "f/errors.csv",
            [
                f"A;2;{n * 90};{text}"
                for n, text in enumerate(["0", *NUMBERS, *INVALID_NUMBERS])
            ],
        ),
        *make_file_rows(
            "f/exposures.csv",
            [f"a;{text};{n}" for n, text in enumerate(IDS)],
            march_datetime(10, 2),
        ),
        *make_file_rows(
            "f/again.csv",
            [
                "a;7;99",
                "7;1;5",
                "lonely;1;1",
                f"{ID_BOUND + 1};1;2",
                f"{ID_BOUND + 2};1;",
            ],
        ),
        *make_file_rows(
            "f/short.csv",
            ["", "7", "7;1", ";;", "7\t1\t2", "only short;1"],
            march_datetime(30, 23),
        ),
        *make_file_rows("f/end of time.csv", ["7;3;8"], datetime.max),
        *make_file_rows(
            "f/curves.csv",
            [*slow_converging, *high_precision, "zero;1;0", "zero;1;-0.0"],
            march_datetime(19, 0, 1),
        ),
    ]


def _object_lines(rng: random.Random) -> list[tuple]:
    step = 4.9 / 3600
    chain = [f"chain{rng.random()};{(359.95 + n * step) % 360};0" for n in range(80)]
    cluster = [
        f"clump{n};{200 + rng.gauss(0, 2e-5)};{10 + rng.gauss(0, 2e-5)}"
        for n in range(150)
    ]
    coincident = [f"pile{n};40;40" for n in range(60)]
    poles = [
        "p2;10;-90",
        "p1;250;-90",
        "p3;0;-89.9994",
        "p4;180;-89.9994",
        "p5;90;-89.998",
        "n;359;90",
    ]
    boundaries = [
        "e1;350;-5",
        "e2;0;-20",
        "e3;180;0",
        "e4;-0.0;-1e-300",
        "e5;360;0",
        "e6;5;90.1",
    ]
    boundaries += ["e7;29.999999999999996;-10"]
    return [
        *make_file_rows("o/marked.csv", [f"{BOM_HEADER};ra;decl"], march_datetime(5)),
        *make_file_rows(
            "o/keys.csv",
            [f"{key};{(359.7 + n / 10) % 360};-5;1" for n, key in enumerate(KEYS)],
            march_datetime(13),
        ),
        *make_file_rows(
            "o/refit.csv",
            ["7;351;-19", "7;352;-19", "hot;0.4;-5", "A;NaN;0", "slow;1;1"],
            march_datetime(16),
        ),
        *make_file_rows(
            "o/Refit.csv",
            ["7;353;-19", "hot;0.4;-5", *["copies;1;-1"] * 40, "zero;1;1"],
            march_datetime(16),
        ),
        *make_file_rows(
            "o/unknown.csv",
            ["7;1;1", "bright;2;2", f"{ID_BOUND + 1};95;0", f"{ID_BOUND + 2};;"],
        ),
        *make_file_rows(
            "o/numbers.csv",
            [
                f"n{n};{text};{text}"
                for n, text in enumerate((*NUMBERS, *INVALID_NUMBERS))
            ],
        ),
        *make_file_rows(
            "o/short.csv", ["", "lonely;1", "only short;1;1"], march_datetime(1)
        ),
        *make_file_rows(
            "o/sky.csv",
            [*chain, *cluster, *coincident, *poles, *boundaries],
            march_datetime(3),
        ),
    ]


def _exposure_lines(rng: random.Random) -> list[tuple]:
    times = [rng.uniform(0, 30) for _ in range(24)]
    steady = [
        f"{key};{'+0' * (n % 2)}{n};{rng.gauss(mean_flux, 5) * (0.5 if n == 3 else 1)};5;0;{time}"
        for mean_flux, key in enumerate(KEYS, 900)
        for n, time in enumerate(times)
    ]
    periodic = [
        f"hot;{n % 9};{900 + 80 * math.sin(n / 7) + rng.random()};{1 + n % 3};0;{n / 11}"
        for n in range(300)
    ]
    nightly = [
        f"nightly;{n};{2**30 + n % 2 + rng.random() / 9};1;0;{n}" for n in range(22)
    ]
    skewed_weights = [
        f"precise;{n};{rng.random()};{1e-7 if n == 4 else 1};0;{time}"
        for n, time in enumerate(times)
    ]
    unusable = [f"dark;{n};0;1;0;{n}" for n in range(25)] + [
        f"rare;{90 + n % 4};{n};1;0;{n % 19}" for n in range(30)
    ]
    parsing_cases = [
        f"odd;{n};700;{text};0;{text}"
        for n, text in enumerate(["", *NUMBERS, *INVALID_NUMBERS])
    ]
    return [
        *make_file_rows(
            "e/steady.csv",
            [*steady, *steady[:5], "", "7;1", "7;x;1;1;0;1", "7;1;NaN;1;0;1", "7;99;5"],
        ),
        *make_file_rows(
            "e/curves.csv",
            [*periodic, *nightly, *skewed_weights, *unusable, *parsing_cases],
            march_datetime(9),
        ),
    ]


CSV_FILES = {
    "t/plain.csv": "1,10,x\n2,20,y\n",
    "t/cut off.csv": "1,10,x\n2,20,y",
    "t/empty.csv": "",
    "t/only tail.csv": "1,-4",
    "t/bad tail.csv": "1,2,x\n,",
    "t/a/blank.csv": "\n1,10,x\n\r\n\n \n",
    "t/a/crlf.csv": "1,10,x\r\n2,5\r\n",
    "t/a/lone cr.csv": "1,10,x\ry\n2,5,y\n\r",
    "t/a/b%20+'é/huge.csv": f"a,{2**63 - 1},x\n" * 3 + f"a,{2**63},x\n",
    "t/A/values.csv": "".join(f"cell,{text},band\n" for text in IDS) + "5\n,5\n",
    "t/A/separators.csv": "a\N{LINE SEPARATOR}b,3,\x85\n1,4\N{LINE SEPARATOR}\n",
    "t/_hidden.csv": "1,1,z\n",
    "t/only hidden/.crc": "1,1",
    "t/_seen/file.csv": "1,-8,z\n",
    "/rooted//twice.csv": "1,2\n",
    "top.csv": "cell,count,band\n1,3,z\n",
}


def _file_changes() -> list[tuple]:
    rewrites = [(100 + n, "t/a/crlf.csv", f"1,{n},x\n") for n in range(30)]
    return [
        (5, "t/plain.csv", None),
        (2, "t/plain.csv", "1,1,x\n"),
        (3, "t/plain.csv", "1,2,x\n"),
        (7, "t/new.csv", "1,7,x\n1,1"),
        (7, "t/new.csv", "1,7,x\n1,1"),
        (6, "t/new.csv", None),
        (8, "t/never there.csv", None),
        (9, "t/_hidden.csv", "1,2,x\n"),
        (-1, "top.csv", ""),
        *rewrites,
    ]


def _selection_cuts() -> list[tuple]:
    bounds = [
        (0.0, 90.0),
        (-0.0, None),
        (0.17, 0.18),
        (0.18, 0.17),
        (7.0, 7.0),
        (None, 1.0),
        (math.nan, 1.0),
    ]
    bounds += [(-math.inf, math.inf), (math.inf, math.nan), (-1.0, math.nan)]
    field_nos = [3, 55, 57, 900, 0, -(2**31), None]
    comparisons = ["gt", "lt", "eq", "inside", "GT", None]
    cuts = product(field_nos, comparisons, bounds, [None, -1.0, math.nan])
    return [
        (n, None, field_no, op, *bound, empty_as)
        for n, (field_no, op, bound, empty_as) in enumerate(cuts)
    ]
