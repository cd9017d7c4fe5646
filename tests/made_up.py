"""Test data builders. All job cards, employers, candidates and corrupted texts are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from wagelens.sources.tables import INPUT_SCHEMAS

START_TIME = datetime(2025, 3, 3)
CARD_CSS_CLASS = "job-card-wrapper"
CSV_HEADER = "title,salary,city,raw_text"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}

_TITLES = [
    "分析师",
    "分析师 Python",
    " 分析师\u3000",
    "北京分部",
    "2025年校招",
    "MySQL/Excel",
    '"a",b\\',
    "😀南京😀😀😀😀😀😀",
    "",
]
_SALARY_LINES = [
    "\ue031-\ue032K",
    "\ue031\ue03a-\ue032\ue033K·薪",
    "\ue031-\ue032\ue033K",
    " \ue031-\ue032K",
    "面议",
]
_EXPERIENCE = [
    "3-5年",
    "3-5年",
    "1-3年",
    "1-3年",
    "在校/应届",
    "经验不限",
    "１０年以上",
    "1.5年",
    "1 - 3年",
    "2-1-4年",
]
_DEGREES = [
    "本科",
    "本科",
    "本科",
    "大专",
    "硕士",
    "博士",
    "学历不限",
    "学历要求本科",
    "本科，硕士优先",
    "",
]
_TAGS = [
    "Python SQL",
    "spark JAVA c++",
    "Machine Learning",
    "Power BI .NET",
    "Python SQL Excel Tableau Hadoop",
    " ",
]
_EMPLOYERS = ["甲科技", "上海乙公司", "上海丙", "\t甲科技\u00a0", "丁厂"]
_LOCATIONS = [
    *["南京·甲区·某园", "南京·乙区", "南京", "北京·甲区", "北京"] * 3,
    *[
        "南京市·甲区",
        "南京 · 甲区 ",
        "\u3000南京·",
        "江苏·南京",
        "上海或北京",
        "南京大学·甲区",
        "·南京",
        "远程",
        "",
        "南砚州·丙区",
        "砚州",
    ],
]
_SALARIES = [
    *[
        "2140K14新",
        "812K",
        "46K",
        "120K",
        "105K",
        "4020K",
        "0812K",
        "00812K",
        "15K-25K",
    ],
    *["1.5-2K", "８-１４k", "8 -\u30009K", "8500-12001", "1001-9000", "1000-2000"],
    *["40-60K", "1-3K", "1-2K", "60-80K", "8000", "9" * 30 + "K", "面议", "", None],
]


def card(
    place="南京·甲区",
    experience="3-5年",
    degree="本科",
    title="分析师",
    employer="某某科技",
):
    """Build the six-line text of a job card."""
    return "\n".join([title, "\ue031-\ue032K", experience, degree, employer, place])


def posting(posting_id, salary="10-20K", **card_fields):
    """Build a ``raw_postings`` row."""
    return (
        posting_id,
        card_fields.get("title", "分析师"),
        salary,
        "未知",
        card(**card_fields),
    )


def make_element(
    element_id,
    text,
    salary="10-20K",
    run=1,
    page=1,
    css_class=CARD_CSS_CLASS,
    tag="li",
    hours=0.0,
):
    """Build a ``captured_elements`` row."""
    return (
        element_id,
        run,
        page,
        tag,
        css_class,
        text,
        salary,
        START_TIME + timedelta(hours=hours),
    )


def make_revision(revision_id, posting_id, hours, salary="10-20K", withdrawn=False):
    """Build a ``posting_revisions`` row."""
    return (
        revision_id,
        posting_id,
        START_TIME + timedelta(hours=hours),
        withdrawn,
        *posting(posting_id, salary)[1:],
    )


def csv_text(postings, line_terminator="\n"):
    """Serialize ``raw_postings`` rows in the input CSV format."""
    records = (
        ",".join('"' + (field or "").replace('"', '""') + '"' for field in row[1:])
        for row in postings
    )
    return line_terminator.join([CSV_HEADER, *records, ""])


def arrow_table(name, rows):
    """Convert rows to an Arrow table with the named input table's schema."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, INPUT_SCHEMAS[name].split(", "))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table(path, name, rows):
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)
    return str(path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def edge_case_tables(seed=7):
    """Generate small versions of all input tables with nulls, duplicates, ties, hot keys and malformed text."""
    rng = random.Random(seed)

    def random_card():
        line_choices = (
            _TITLES,
            _SALARY_LINES,
            _EXPERIENCE,
            _DEGREES,
            _TAGS,
            _EMPLOYERS,
            _LOCATIONS,
        )
        lines = [rng.choice(choices) for choices in line_choices]
        text = rng.choice(["\n", "\n", "\n", "\r\n"]).join(
            line for line in lines if rng.random() > 0.08
        )
        return rng.choices([text, text + "\n \n", "", None], [30, 2, 1, 1])[0]

    def random_salary():
        noise = "".join(rng.choices("0112589０５--Kk. 薪·", k=rng.randint(1, 7)))
        return rng.choices(
            [
                f"{rng.randint(4, 9)}-{rng.randint(10, 14)}K",
                rng.choice(_SALARIES),
                noise,
            ],
            [6, 3, 2],
        )[0]

    cards = [random_card() for _ in range(300)]

    def random_skewed_card():
        return card(title="置顶 Python") if rng.random() < 1 / 3 else rng.choice(cards)

    def random_posting_fields():
        return (
            rng.choice([*_TITLES, None]),
            random_salary(),
            rng.choice([*_LOCATIONS, "未知", None]),
            random_skewed_card(),
        )

    def random_element(index):
        page = rng.choice([0, rng.randint(1, 60), rng.randint(1, 60)])
        near_miss_classes = [
            CARD_CSS_CLASS + "-x",
            CARD_CSS_CLASS.upper(),
            "a\u00a0" + CARD_CSS_CLASS,
            "",
            None,
        ]
        classes = near_miss_classes + (
            [] if page % 4 == 0 else [CARD_CSS_CLASS, f"a\t{CARD_CSS_CLASS} b"] * 6
        )
        run = rng.choice([1, 1, page % 7])
        tag = rng.choice(["li", "li", "li", "div", "LI"])
        hours = rng.choice([168 * rng.randint(0, 6), rng.uniform(-30, 1200)])
        return make_element(
            10**12 + 37 * index,
            random_skewed_card(),
            random_salary(),
            run,
            page,
            rng.choice(classes),
            tag,
            hours,
        )

    def random_profile(profile_id):
        skills = [
            "Python",
            "SQL",
            "Excel",
            "Spark",
            "Java",
            "Tableau",
            "Hadoop",
            "python",
            "Rust",
            "",
            None,
        ]
        return (
            profile_id,
            rng.choice(
                [
                    "南京",
                    "南京",
                    "南京",
                    "北京",
                    "南京市",
                    "南京 ",
                    "未知",
                    "天津",
                    "",
                    None,
                ]
            ),
            rng.choice(
                ["本科", "本科", "大专", "硕士", "博士", "学历不限", " 本科", None]
            ),
            rng.choice(
                [
                    0.0,
                    -0.0,
                    1.0,
                    2.5,
                    3.0,
                    3.0,
                    3.2,
                    5.0,
                    9.5,
                    -0.3,
                    -1.0,
                    2025.0,
                    1e300,
                    math.nan,
                    math.inf,
                    None,
                ]
            ),
            rng.choices(skills, k=rng.randint(0, 9)) if rng.random() < 0.9 else None,
        )

    def random_file(number):
        text = csv_text(
            [(0, *random_posting_fields()) for _ in range(rng.randint(0, 12))],
            rng.choice(["\n", "\r\n", "\n\n"]),
        )
        text = rng.choices(
            [text, text[:-3], text + "a,b,c,d,e", text + "a,9-12K", "x" + text, ""],
            [12, 1, 1, 2, 1, 1],
        )[0]
        encoding = rng.choices(["utf-8-sig", "utf-8", "gbk", "utf-16"], [4, 2, 3, 1])[0]
        return number, f"台 {number % 5}/cards.csv", text.encode(encoding, "replace")

    def random_revision(revision_id):
        posting_id = rng.choice([3, rng.randrange(0, 2400, 3), rng.randrange(0, 90, 3)])
        return (
            revision_id,
            posting_id,
            START_TIME + timedelta(days=rng.randint(0, 3)),
            rng.random() < 0.2,
            *random_posting_fields(),
        )

    def shuffle_with_duplicates(rows):
        return rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))

    skill_terms = [
        ("Python", "python"),
        ("Python", "PYTHON"),
        ("SQL", " sql\u3000"),
        ("Data", "SQL"),
        ("Data", "excel"),
    ]
    skill_terms += [
        ("C++", "C++"),
        ("C#", ".NET"),
        ("BI", "Tableau"),
        ("Big", "hadoop"),
        ("Never", "a.c"),
        ("Blank", " "),
    ]
    city_names = [
        "砚州",
        "南砚州",
        "北京",
        "南京 ",
        "南京",
        "甲区·某园",
        "",
        None,
        "北京",
        "某\n南",
        "(",
        "远程",
    ]
    return {
        "raw_postings": [
            (3 * i, *random_posting_fields()) for i in rng.sample(range(600), 600)
        ]
        + [(-1, None, None, None, None)],
        "captured_elements": shuffle_with_duplicates(
            [random_element(i) for i in range(900)]
        ),
        "posting_revisions": shuffle_with_duplicates(
            [random_revision(i) for i in range(200)]
        ),
        "posting_files": [random_file(i) for i in range(40)],
        "candidate_profiles": [random_profile(i) for i in range(300)],
        "skill_terms": [*skill_terms, skill_terms[0], (None, "spark"), ("Rust", None)],
        "city_names": list(enumerate(city_names)),
    }
