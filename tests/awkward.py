"""A small, skewed dataset: a third of the rows share one hot key and many others are edge cases.

All data here, including the malformed text, is synthetic.
"""

import json
import random
from datetime import timedelta

from tests.builders import SEPARATOR_LINE, at

HOT_PHONE = "512-000-0000"

FIELD_VALUES = {
    "city": [
        None,
        "",
        " ",
        "Austin",
        "austin ",
        "Austn",
        "Ausn",
        "Äustin",
        "Ames",
        "𝔸mes",
        "A",
    ],
    "state": [None, "", "TX", "TX", "TX", "IA", "IA", "tx", "TX ", "??"],
    "end_year": [
        None,
        None,
        "",
        "1991",
        "1994",
        "1995",
        "1999",
        "96",
        "present",
        "2095",
        "+1996",
    ],
    "start_year": [
        None,
        "",
        "1990",
        "1991",
        "1994",
        "1997",
        " 1994\t",
        "199?",
        "-5",
        "１９９４",
    ],
    "name": [
        None,
        "",
        "\t",
        "The Ferry",
        "the ferry ",
        '"Hï" \\ \x01',
        "名前",
        "x" * 3000,
    ],
    "phone": [
        None,
        "",
        "51",
        " 512-555-0001",
        "512-555-0001\n",
        "(515) 555-0002",
        "999-555-0003",
    ],
    "software": [
        None,
        "",
        " ",
        "WWIV",
        "wwiv 4.2",
        "WWIV v4",
        "Opus 1.",
        "2.5",
        "Opus 1 2",
    ],
    "sysop": [
        None,
        "",
        ",",
        "Ann Lee",
        "ann lee, Bo",
        "Bo,Bo",
        "Cy, Bo ,Ann Lee",
        "Dee,, Émile",
    ],
}

LISTING_LINES = [
    *[SEPARATOR_LINE] * 6,
    SEPARATOR_LINE + " ",
    SEPARATOR_LINE[1:],
    "=" * 74,
    "",
    " 512-555-0001 | The Ferry",
    " 512-555-0002 | Old (1991)",
    "*515-555-0003 | A | B\t",
    "𝔸999-555-0004 | ",
    "512-555-0005 | Column Zero",
    " 512.555.0006 | Dotted",
    " 512-555-0007 | Broken\u2028Name",
    "              | Austin, TX (1990-1994)",
    "              | St. Louis, Mo, MO (1995)",
    "              | Ames, IA (1993) ",
    "              | call 512-555-0008 or 1512-555-00019 (1989)",
    "     SOFTWARE | WWIV",
    "        SYSOP |   ",
    "        SYSOP |",
    "        SYSOP | Émile SOFTWARE | Opus",
]

MALFORMED_JSON = [
    "",
    " \t",
    "{}",
    "plain text",
    '{"phone":"512-555-0001","name":"Cut',
    '{"phone":"512-555-0001"} and more',
    '{"phone":"512-555-0001"}{"phone":"512-555-0002"}',
    '{"phone":"512-555-0001"},{"phone":"512-555-0002"}',
    "{'phone':'512-555-0001'}",
    '{"Phone":"512-555-0001","extra":{"phone":"515-555-0002"}}',
    ' { "phone" : "512-555-0001", "name":"\\u00e9", "start":1994, "end":1990, "duration":3 } ',
    '{"phone":"515-555-0002","name":"N","end":"1990","duration":"long"}',
    '{"phone":5125550001,"duration":4294967296}',
]

LOOKUP_LINES = [
    "area,state",
    "512,TX",
    "512,TX",
    "515,ia",
    '"042","St. Kitts, Upper"',
    "999,NV",
    "800,A",
    "800,B",
    "801,",
    "802,  ",
    "803,UT,overlay",
    "804",
    " 805,CA",
    "51,TX",
    ",TX",
    "",
    "  ",
]


def tables():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "area_codes": [
            ("512", "TX"),
            ("515", "IA"),
            ("042", "St. Kitts & Co"),
            ("214", "TX"),
        ],
        "area_code_lines": list(enumerate(LOOKUP_LINES, 1)),
        "board_records": [
            _generate_record(rng) | {"record_id": 3 * n - 50} for n in range(600)
        ],
        "record_feed": _generate_feed(rng),
        "record_lines": _generate_record_lines(rng),
        "listing_lines": _generate_listing_lines(rng),
        "listing_files": _generate_listing_files(rng),
        "index_pages": _generate_index_pages(rng),
        "downloads": _generate_downloads(rng),
        "report_lines": _generate_report_lines(rng),
        "pages": [
            (
                1,
                "HTTP://a.example?x/y",
                '<a href="/p?a=&amp;"><!-- href="/" --> HREF="/no"',
            ),
            (2, None, 'href="/p" href="/p" href="p"'),
            (3, "a.example/x", 'href="/line\nbreak"'),
            (4, "http://a.example", None),
        ],
    }


def _generate_record(rng):
    record = {field: rng.choice(values) for field, values in FIELD_VALUES.items()}
    valid_phone = (
        f"{rng.choice(['512', '515', '042', '777'])}-555-{rng.randrange(30):04d}"
    )
    record["phone"] = rng.choice([HOT_PHONE, valid_phone, record["phone"]])
    record["name"] = rng.choice(
        [record["name"], f"The Long Ferry No. {rng.randrange(40)}"]
    )
    return record | {"collected_at": at(hours=-rng.randrange(0, 2000, 31))}


def _generate_feed(rng):
    feed = [
        _generate_record(rng)
        | {"delivery_id": n, "arrived_at": at(hours=rng.randrange(0, 300, 12))}
        for n in range(150)
    ]
    for row in feed[::3]:
        row["collected_at"] = row["arrived_at"] - timedelta(
            days=1, microseconds=rng.randrange(2)
        )
    return feed + feed[:10] + [feed[20]] * 70


def _generate_record_lines(rng):
    def to_json_line(record):
        payload = {field.removesuffix("_year"): record[field] for field in FIELD_VALUES}
        return json.dumps(payload, ensure_ascii=rng.random() < 0.5)

    return list(
        enumerate(
            [to_json_line(_generate_record(rng)) for _ in range(200)]
            + MALFORMED_JSON * 2
        )
    )


def _generate_listing_lines(rng):
    files = {
        file_id: rng.choices(LISTING_LINES, k=rng.randrange(1, 60))
        for file_id in range(2, 20)
    }
    files |= {
        1: rng.choices(LISTING_LINES, k=400),
        20: LISTING_LINES[6:],
        21: [SEPARATOR_LINE],
    }
    files |= {22: files[2], 23: files[2], 24: files[2][::-1]}
    rows = []
    for file_id, lines in files.items():
        line_no = rng.choice([-20, 0, 16_380])
        for line in lines:
            line_no += rng.choice([1] * 20 + [7, 20_000, 2**30])
            rows.append((file_id, line_no, line))
    rng.shuffle(rows)
    return rows


def _generate_listing_files(rng):
    def generate_listing(newline):
        return newline.join(
            rng.choices([line for line in LISTING_LINES if line.isascii()], k=40)
        )

    return [
        ("a/042.txt", generate_listing("\n").encode()),
        ("a/_hidden.txt", (generate_listing("\r\n") + "\r\n\r\n").encode()),
        (
            ".dot/b c+d%20[1].txt",
            b"\xef\xbb\xbf" + generate_listing("\r").encode() + b"\x1a",
        ),
        ("ü/é:x.gz", f" 512-555-0001 | Café\n\r{SEPARATOR_LINE}\n".encode("latin-1")),
        ("a/half.txt", b"\xef\xbb\xbfmark, then \xff\x85 no UTF-8"),
        ("a/empty.txt", b""),
        ("a/mark.txt", b"\xef\xbb\xbf"),
        ("a/blank.txt", b"\n"),
        ("a/7.txt", b""),
        ("a/index.html", b'<a href="042/042.txt">042.txt</a>\r7.txt 1984.txt 515.TXT'),
        ("index.html", b"1.txt"),
        ("output.json", b"{}"),
        ("é" * 50, generate_listing("\n").encode()),
        ("é" * 200, generate_listing("\n").encode()),
        ("..//x.html", b"042.txt"),
    ]


def _page_url(page_no):
    return f"http://site-{page_no % 3}.example/{page_no}/{'list' if page_no % 7 else 'index'}.html"


def _generate_index_pages(rng):
    def generate_html():
        file_names = rng.choices(
            ["042.txt", "042.txt", "1512.txt", "515.TXT", "7.txt"], k=3
        )
        links = [f'<a href="{_page_url(rng.randrange(30))}">' for _ in range(2)]
        return " ".join(file_names + links)

    pages = [
        (n, _page_url(n % 25), at(minutes=20 * n), generate_html()) for n in range(32)
    ]
    return [*pages, (40, "no slash", at(), "042.txt"), (41, _page_url(1), at(), None)]


def _generate_downloads(rng):
    def generate_url(page_id):
        file_stem = rng.choice(["042", "042", "512", "8"])
        return f"{_page_url(page_id).rpartition('/')[0]}/{file_stem}/{file_stem}.txt"

    rows = []
    for file_id in [*range(1, 22), *range(25, 90)]:
        page_id = rng.choice([0, 0, 1, 2, 30])
        fetched_at = at(
            minutes=20 * page_id + rng.choice([-1, 0, 30, 60, 61, 150, 180, 900])
        )
        status = rng.choice([200, 200, 200, 404, None])
        source_page_id = rng.choice([page_id] * 5 + [None])
        rows.append(
            (file_id, source_page_id, generate_url(page_id), fetched_at, status)
        )
    return rows + [
        (n, 40, "042/042.txt", at(seconds=n - 0.5), 200) for n in (22, 23, 24)
    ]


def _generate_report_lines(rng):
    def generate_report():
        years = rng.choices(["1990", "1991", "", " 1991"], k=rng.randrange(1, 6))
        return [
            json.dumps({"start": year, "count": rng.randrange(3)}) for year in years
        ]

    bad_lines = {
        2: '{"start":"19',
        4: "",
        5: '{"start":1990,"count":1}',
        7: '{"start":"1990","count":"1"}',
    }
    return [
        (run_id, name, 3000 * line_no, line)
        for run_id in range(20)
        for name in ("starts_per_year", "starts_per_year_per_state")
        for line_no, line in enumerate(
            generate_report() + ([bad_lines[run_id]] if run_id in bad_lines else [])
        )
    ]
