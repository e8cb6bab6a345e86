"""Small synthetic test tables covering the edge cases that the schemas allow.

They contain nulls, NaN, infinities, ties, duplicates, one hot key each, text that needs CSV escaping, and pages
with deliberately malformed HTML.
"""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardmill.sources.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'say "so", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "é😀;",
    "\uffff",
]

# Clocks in the tests' time zone skip from 02:00 to 03:00 on this night.
BEFORE_DST_TRANSITION = datetime(2021, 3, 28, 1, 59, 40)


def write_table(path: str, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(f"{folder}/{name}.parquet", name, rows)
    return str(folder)


def awkward_tables(seed: int = 7) -> dict[str, list[tuple]]:
    draw = random.Random(seed)
    builders = (
        _generate_sensor_tables,
        _generate_claims_tables,
        _generate_epidemic_tables,
        _generate_agent_tables,
        _generate_review_tables,
        _pairs,
        _generate_page_tables,
    )
    return {name: rows for build in builders for name, rows in build(draw).items()}


def _maybe_edge_case(
    draw: random.Random, normal_value, edge_cases: list, edge_case_rate: float = 0.15
):
    return draw.choice(edge_cases) if draw.random() < edge_case_rate else normal_value


def _random_number(draw: random.Random) -> float | None:
    return _maybe_edge_case(
        draw,
        draw.randrange(-40, 80) / 16,
        [None, nan, inf, -inf, 0.0, 64.0, -32.5],
        0.1,
    )


def _generate_sensor_tables(draw: random.Random) -> dict:
    def random_timestamp(subsecond: bool) -> datetime | None:
        offset = timedelta(days=draw.choice([0, 0, 1, 40]), seconds=draw.randrange(45))
        micros = timedelta(
            microseconds=draw.choice([0, 1, 250_000, 999_999]) if subsecond else 0
        )
        return _maybe_edge_case(
            draw,
            BEFORE_DST_TRANSITION + offset + micros,
            [None, BEFORE_DST_TRANSITION + timedelta(seconds=30)],
            0.25,
        )

    readings = []
    for reading_id in draw.sample(range(5000), 900):
        feed = draw.choice(["AB"] * 10 + ["D"] * 5 + ["C"] * 3 + ["ab"])
        values = [
            _random_number(draw) if channel in feed.upper() else None
            for channel in "ABCD"
        ]
        subsecond = feed == "AB" or draw.random() < 0.1
        readings.append(
            (
                reading_id,
                draw.choice([1, 1, 1, 1, 2, 3, 4, 5, 6]),
                feed,
                random_timestamp(subsecond),
                *values,
            )
        )
    readings += [
        (6000 + n, 7, "AB", BEFORE_DST_TRANSITION, 2.5, 2.5, None, None)
        for n in range(5)
    ]
    readings += [
        (6100 + n, 8, "C", random_timestamp(False), None, None, 1.0 + n, None)
        for n in range(30)
    ]
    readings += [(6200, 9, "D", None, None, None, None, 3.0)]
    modes = [
        (
            change_id,
            draw.choice([1, 1, 2, 3, 4, 5, 8, 99]),
            random_timestamp(False),
            _maybe_edge_case(
                draw, draw.choice(["P1", "P11", "p1"]), [None, *EDGE_CASE_TEXTS], 0.3
            ),
            _maybe_edge_case(draw, draw.choice(["1", "2", "11"]), [None, "", " 1"]),
        )
        for change_id in draw.sample(range(500), 120)
    ]
    return {"vibration_readings": readings, "milling_modes": modes}


def _generate_claims_tables(draw: random.Random) -> dict:
    facilities = ["000000010"] * 4 + [
        "000000029",
        "2A0000003",
        "00000004Z",
        "990000001",
        "990000046",
        "990000047",
        "",
    ]

    def random_stay_key() -> tuple:
        return _maybe_edge_case(
            draw, (draw.choice(facilities), draw.randrange(25)), [("000000029", 1)], 0.3
        )

    invalid_dates = [
        None,
        0,
        -1012020,
        31022020,
        29022021,
        1132020,
        1002020,
        32012020,
        1010000,
        12020,
        10**12,
    ]
    stays = [
        (
            *random_stay_key(),
            _maybe_edge_case(
                draw, "05M091", [None, "", "90", "90Z001", "90Z002", " 90Z", "9"], 0.4
            ),
            draw.choice([8, 8, 7, None]),
            draw.choice([5, 5, 1, None]),
            _maybe_edge_case(
                draw,
                draw.choice([29022020, 1012021, 31122020, 15042020, 1010001]),
                invalid_dates,
                0.3,
            ),
        )
        for _ in range(200)
    ]
    edge_case_codes = [None, "aafa003", "AAFA003 ", *EDGE_CASE_TEXTS] + ["AAFA003"] * 12
    acts = [
        (
            *random_stay_key(),
            _maybe_edge_case(draw, f"B{draw.randrange(260):03d}", edge_case_codes, 0.3),
            draw.choice([1, 2, 0, -1, None]),
        )
        for _ in range(600)
    ]
    billing = [
        (
            draw.choice([*facilities[4:], "000000777"]),
            draw.choice(["state-run", "state-run", "private", "private", "other"]),
            _maybe_edge_case(draw, "ATU", [None, "atu", "ATU ", ""], 0.4),
            draw.choice([1, 3, 0, -2, None]),
        )
        for _ in range(60)
    ]
    return {
        "hospital_stays": stays,
        "hospital_acts": acts,
        "outpatient_billing": billing,
    }


def _generate_epidemic_tables(draw: random.Random) -> dict:
    releases = {}
    for _ in range(300):
        day = date(2020, 3, 25) + timedelta(
            days=draw.choice([0, 1, 2, 5, 6, 9, 10, 11])
        )
        key = (
            draw.randrange(1, 14),
            draw.choice([0, 0, 9, 90]),
            day,
            day + timedelta(days=draw.randrange(4)),
        )
        releases[key] = [
            _maybe_edge_case(draw, draw.randrange(50) * (day.day != 27), [None])
            for _ in range(3)
        ]
    patients = [(*key[:3], *counts, key[3]) for key, counts in releases.items()]
    invalid_dates = [
        None,
        "",
        "31/02/2020",
        "2020-03-20",
        "1/03/2020",
        "20/03/2020 ",
        "20/03/2020\n",
        "01/01/0000",
    ]
    incidence = [
        (
            _maybe_edge_case(draw, "29/02/2020", invalid_dates, 0.5),
            _maybe_edge_case(
                draw,
                draw.choice(["Côte d'Or", "CÔTE D'OR", "Île", "Zed", "Cœur"]),
                [None, *EDGE_CASE_TEXTS],
                0.5,
            ),
            draw.randrange(1, 12),
            draw.choice([0, 4, None]),
        )
        for _ in range(50)
    ]
    return {
        "epidemic_patients": patients + draw.sample(patients, 40),
        "epidemic_incidence": incidence,
    }


def _generate_agent_tables(draw: random.Random) -> dict:
    edge_case_numbers = [
        None,
        "",
        "N/A",
        " 1",
        "1.",
        ".5",
        "+1",
        "1e3",
        "٣",
        "1\n",
        ",",
        "-",
        "9" * 20,
        "1,,2",
        "-0",
    ]
    invalid_dates = [
        None,
        "02/30/2021",
        "2021-01-05",
        "1/05/2021",
        "13/01/2021",
        "01/05/21",
    ]

    def random_price() -> str | None:
        return _maybe_edge_case(
            draw, f"{draw.randrange(-200, 400_000) / 100:,.2f}", edge_case_numbers
        )

    prices = [
        (
            draw.choice(["HOT"] * 12 + ["two, words", "two, words", "", "rare"]),
            _maybe_edge_case(
                draw, f"01/{draw.randrange(1, 29):02d}/2021", invalid_dates
            ),
            *(random_price() for _ in range(4)),
            _maybe_edge_case(
                draw, f"{draw.randrange(10**10):,}", [*edge_case_numbers, "1.5"], 0.3
            ),
        )
        for _ in range(120)
    ]
    events = [
        (
            draw.randrange(40),
            _maybe_edge_case(
                draw,
                BEFORE_DST_TRANSITION + timedelta(hours=draw.randrange(0, 60, 11)),
                [None],
            ),
            draw.choice([1, 1, 1, 2, 3, None]),
            "step",
            _maybe_edge_case(
                draw,
                draw.randrange(185) * 1.0,
                [None, nan, inf, 37.0, 39.0, 39.5, 190.0, 250.0],
                0.3,
            ),
            None,
        )
        for _ in range(200)
    ]
    duplicate_price = ("HOT", "01/14/2021", "1", "1", "1", "1,000.25", "5")
    duplicate_event = (20, BEFORE_DST_TRANSITION, 2, "step", 190.0, None)
    return {
        "stock_prices": prices + [duplicate_price] * 60,
        "events": events + [duplicate_event] * 80,
    }


def _random_text(draw: random.Random, n_words: int) -> str:
    vocabulary = (
        "good|Better|IMPROVED|poor|worse|failed|goodness|good2|égood|trial|dose|c+d|C+D|émol|ÉMOL|ends.|why?|no!"
        "|3.5|(a|b)|[1|2]|\u00a0|\u2003|\n|the|of"
    ).split("|")
    return " ".join(draw.choices(vocabulary, k=n_words))


def _generate_review_tables(draw: random.Random) -> dict:
    edge_case_tones = [
        None,
        [],
        [1.0, 2.0],
        [1.0, 2.0, 3.0, 4.0],
        [1000.0, 1000.0, -1000.0],
        [0.0, 2.0, 2.0],
    ]
    reviews = [
        (
            review_id,
            _maybe_edge_case(
                draw, _random_text(draw, 12), [None, *EDGE_CASE_TEXTS], 0.3
            ),
            None,
            draw.choice([0, 0, 0, 1, 1, 1, 2, -1, None]),
            _maybe_edge_case(draw, _random_number(draw), [1e-300, 0.1 + 0.2, 800.0]),
            draw.choice([1.5, 1.5, nan, None]),
            _maybe_edge_case(
                draw, [_random_number(draw) for _ in range(3)], edge_case_tones, 0.3
            ),
        )
        for review_id in [*range(150), 2**40]
    ]
    return {"labelled_reviews": reviews}


def _pairs(draw: random.Random) -> dict:
    def random_sentence() -> str | None:
        return _maybe_edge_case(
            draw,
            _random_text(draw, draw.choice([4, 20, 30, 70])),
            [None, "<|endoftext|>", *EDGE_CASE_TEXTS],
            0.2,
        )

    def random_translation_repr() -> str | None:
        edge_cases = [
            None,
            "",
            "[]",
            "bare",
            "[{'t': ''}]",
            "[{'t': \"it's\"}]",
            "[{'t': 'a': b'}]",
            "[{'t': 'x\\n]}'}]",
        ]
        return _maybe_edge_case(
            draw, str([{"translation_text": _random_text(draw, 5)}]), edge_cases, 0.4
        )

    invalid_vectors = [
        None,
        [],
        [0.5] * 15,
        [nan] + [0.5] * 15,
        [None] + [0.5] * 15,
        [0.5] * 15 + [inf],
    ]
    pairs = [
        (
            f"{pair_number:010x}",
            draw.choice(["train"] * 6 + ["test", "test", "other"]),
            random_sentence(),
            random_sentence(),
            draw.choice(["en", "fr", "zh", None]),
            None,
            _maybe_edge_case(draw, pair_number % 3, [None, 3, -1]),
            _maybe_edge_case(
                draw,
                [draw.gauss(dim % 3 == pair_number % 3, 2) for dim in range(16)],
                invalid_vectors,
            ),
        )
        for pair_number in draw.sample(range(400), 200)
    ]
    pair_ids = [pairs[0][0]] * 40 + [f"{draw.randrange(400):010x}" for _ in range(90)]
    return {
        "sentence_pairs": pairs,
        "pair_translations": [
            (pair_id, random_translation_repr(), random_translation_repr())
            for pair_id in pair_ids
        ],
    }


def _generate_page_tables(draw: random.Random) -> dict:
    noise = [
        "<!-- <cite>hidden</cite> -->",
        '<script>\'</div><cite>x</cite><a class="ref nowrap" href="/articles/s0">\'</script>',
        "<style>cite{}</style>",
        *(
            "</span>",
            "</div>",
            "<b>",
            "<p>",
            "<br>",
            "<div/>",
            "<![odd[ x ]]>",
            "a < b",
            "&amp;&#177;&nbsp;&x",
            "##",
        ),
    ]

    def build_noisy_page(parts: list[str]) -> str | None:
        fragments = [
            fragment
            for part in parts
            if draw.random() < 0.92
            for fragment in (part, _maybe_edge_case(draw, "", noise, 0.2))
        ]
        html = "".join(fragments)
        return _maybe_edge_case(
            draw, html, [None, "", "".join(fragments[: len(fragments) // 2])], 0.12
        )

    def build_first_site_article() -> str | None:
        def random_heading() -> str:
            text = draw.choice(
                ["Purpose", "Conclusion", "CONCLUSIONS", "In <i>conclusion</i>"]
            )
            return f'<div class="sectionInfo heading">{text}</div>'

        return build_noisy_page(
            [
                f'<div class="tocHeading">\n<span>{draw.choice(["EDITORIAL", "Editorial", "ERRATA ", ""])}</span>',
                '\n<span>Lung, "small"</span>\r\n</div>',
                '<DIV CLASS="articleContentTitle wide"><h1>A title</h1></DIV><cite>J <i>One</i></cite>',
                "<a class='entryAuthor'>Ann</a><a class='entryAuthorMore'>all</a><a class='x entryAuthor'>Bo</a>",
                '<article class="article">',
                '<div class="abstractSection full">',
                *(
                    part
                    for _ in range(3)
                    for part in (random_heading(), f"<p>{_random_text(draw, 9)}</p>")
                ),
                "</div>",
                f'<div class="abstractSection">{random_heading()}later</div></article>',
            ]
        )

    def build_second_site_article() -> str | None:
        headings = [
            "Background",
            "Background/objectives",
            "Subjects/methods",
            "Conclusions",
            "results",
            "Aims",
        ]
        return build_noisy_page(
            [
                f'<li id="breadcrumb1">\n{draw.choice(["Velmarin&nbsp; Reports", "Other", " "])}\u2003</li>',
                f'<li id="breadcrumb2"><a>{draw.choice(["articles", "review  articles", "Articles"])}</a></li>',
                '<h1 class="c-article-title">Two\r\nlines</h1><a data-test="author-name">Cy</a>',
                draw.choice(["<time>no date</time>", "<time datetime></time>", ""])
                + "<time datetime='2020-01-02'>",
                draw.choice(
                    [
                        "",
                        "",
                        '<div class="article__teaser"></div>',
                        '<div class="article__teaser">Teaser',
                    ]
                ),
                '<div class="c-article-section__content">',
                *(
                    f"<h3>{draw.choice(headings)}</h3><p>{_random_text(draw, draw.choice([3, 12, 12, 170]))}</p>"
                    for _ in range(3)
                ),
                "</div>",
            ]
        )

    def build_listing_page() -> str | None:
        def build_anchors(n: int) -> str:
            return f'<a class="ref nowrap" href="/full/{n}/full/x"></a><a href="/articles/s{n}?a=1&amp;b=2">hit</a>'

        hits = [
            build_anchors(draw.choice([0, 0, draw.randrange(40)]))
            for _ in range(draw.choice([0, 1, 2, 3, 3, 4, 4]))
        ]
        return build_noisy_page(
            [
                *hits,
                '<a class="ref nowrap">Top</a><a class="ref nowrap pdf" href="/pdf">PDF</a>',
            ]
        )

    rows = []
    terms = ["c+d", "Émol", "dose", "a b&c_d*~", ""]
    for _ in range(110):
        search_id = draw.choice([1, 1, 1, *range(2, 16)])
        page_no = _maybe_edge_case(
            draw, draw.randrange(1, 7), [None, 0, -1, 2**31 - 1], 0.1
        )
        layout = _maybe_edge_case(draw, 1 + search_id % 2, [1, 2, 3], 0.1)
        rows.append(
            (
                "search",
                build_listing_page(),
                layout,
                "listing",
                search_id,
                draw.choice(terms),
                2010,
                2020,
                page_no,
            )
        )
    rows += [
        ("search", '<a href="/articles/s0">x</a>', 2, "listing", 50, "dose", 1, 2, n)
        for n in range(1, 60)
    ]
    for _ in range(160):
        n, layout = draw.randrange(30), draw.choice([1, 2])
        url = (
            f"https://one.example/abs/{n}/abs/x"
            if layout == 1
            else f"https://two.example/articles/s{n}?a=1&b=2"
        )
        html = (
            build_first_site_article() if layout == 1 else build_second_site_article()
        )
        rows.append(
            (
                url,
                html,
                _maybe_edge_case(draw, layout, [3], 0.05),
                "article",
                1,
                draw.choice(terms),
                2010,
                2020,
                None,
            )
        )
    page_ids = draw.sample(range(2000), len(rows))

    generic_parts = [
        "<title>T &amp; t</title>",
        "<nav><a href='/a'>A</a>",
        "<a href='x'>B<a>C",
        "</nav>",
        "<H1>Head</H1>",
    ]
    generic_parts += [
        "<article>Body<p>more</article>",
        "<footer>Foot <a href='/b?c&amp;d'>D</a></footer>",
    ]
    return {
        "journal_pages": [(page_id, *row) for page_id, row in zip(page_ids, rows)],
        "pages": [
            (n, None, build_noisy_page(draw.sample(generic_parts, draw.randrange(8))))
            for n in range(80)
        ],
    }
