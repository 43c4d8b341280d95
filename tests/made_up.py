"""Builders for small test tables. All reviews and data corruption here are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reviewscope.schemas import REVIEW, SCORED, TABLES, UPDATE, header_name

THEMES = [
    "story plot ending quest lore hero".split(),
    "lag crash bug patch server frames".split(),
    "music art style mood cafe color".split(),
]
CSV_HEADER = ",".join(["", *map(header_name, REVIEW.names[1:])])
EXPORT_HEADER = "\t".join(["", "row", *map(header_name, REVIEW.names[1:])])
CRAWL_START = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "nan",
    "null",
    "\n",
    "\r",
    "\t",
    '"',
    '""',
    "\\",
    '\\"',
    "a\\",
    "#first",
    " padded ",
    "one\r\ntwo\rthree\n\nfour\r\n",
    'say "hi", twice,',
    "tab\tinside",
    "about the app_id field",
    "Don't CAFÉ 60fps _x",
    "cafe\u0301 rock'n'roll you’ll 'tis o''clock",
    "жёлтый 한국어 がぎ m² ½ 👍",
    "line\u2028separator\u0085next\xa0space",
    "x" * 15 + " " + "y" * 16,
    "story " * 3000,
]
UNPARSABLE_VALUES = [
    "n/a",
    "1,204",
    "12 h",
    "nan",
    " 7",
    "+7",
    "7.",
    ".5",
    "1e999",
    "yes",
    "٣",
    "9223372036854775808",
]


def review(**values) -> dict:
    """Build a valid review row with the given column overrides."""
    defaults = (
        0,
        1,
        "Game",
        1,
        "english",
        "story",
        1_600_000_000,
        1_600_000_000,
        True,
        0,
        0,
        0.0,
        0,
    )
    return (
        dict(
            zip(
                REVIEW.names,
                (*defaults, True, False, False, 1, 1, 1, 0.0, 0.0, 0.0, 0.0),
            )
        )
        | values
    )


def reviews(*row_overrides: dict) -> list[dict]:
    """Build one review per dict of overrides, with ``row_no`` and ``review_id`` numbered from 0."""
    return [
        review(row_no=i, review_id=i) | overrides
        for i, overrides in enumerate(row_overrides)
    ]


def update(update_id: int, **values) -> dict:
    row = (
        review(
            update_id=update_id,
            fetched_at=CRAWL_START + datetime.timedelta(hours=update_id),
        )
        | values
    )
    return {name: row[name] for name in UPDATE.names}


def word_vectors() -> list[dict]:
    """Generate word embeddings clustered by theme."""
    rng = random.Random(0)
    centroids = [[rng.gauss(0, 1) for _ in range(25)] for _ in THEMES]
    return [
        {
            "token": word,
            "embedding": [round(x + rng.gauss(0, 0.3), 4) for x in centroid],
        }
        for theme, centroid in zip(THEMES, centroids)
        for word in [*theme, theme[0].upper()]
    ]


def start_centres() -> list[dict]:
    """Build initial centroids with unsorted IDs, including one duplicate and one outlier."""
    points = [row["embedding"] for row in word_vectors()[::7]]
    points = [[0.5 * x for x in point] for point in (*points, points[0])] + [
        [100.0] * 25
    ]
    return [
        {"centre_id": i, "centre": point}
        for i, point in zip((30, 10, -5, 20, 40), points)
    ]


def create_dataframe(spark, rows: list[dict], schema=REVIEW):
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))


def write_parquet(path, rows: list[dict], schema) -> str:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write a data directory with the given tables, default word vectors and centroids, and all other tables empty."""
    tables = {"word_vectors": word_vectors(), "start_centres": start_centres()} | tables
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def row_to_fields(row: dict) -> list[str]:
    return ["" if value is None else str(value) for value in row.values()]


def format_csv_record(fields: list[str]) -> str:
    return ",".join(_quote_field(field, ',"\r\n') for field in fields)


def format_csv_content(rows: list[dict]) -> str:
    return "".join(
        f"{record}\n"
        for record in [
            CSV_HEADER,
            *(format_csv_record(row_to_fields(row)) for row in rows),
        ]
    )


def format_export_line(fields: list[str]) -> str:
    return "\t".join(
        _quote_field(_remove_tabs_and_newlines(field), '"') for field in ["0", *fields]
    )


def number_lines(lines: list[str]) -> list[dict]:
    return [{"line_no": i, "line": line} for i, line in enumerate(lines, 1)]


def _quote_field(field: str, special_chars: str) -> str:
    return (
        '"' + field.replace('"', '""') + '"'
        if set(field) & set(special_chars)
        else field
    )


def _remove_tabs_and_newlines(text: str) -> str:
    return text.translate(dict.fromkeys(map(ord, "\r\n\t")))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, extreme values, malformed records and a third of rows on one hot key."""
    generator = _EdgeCaseGenerator(seed)
    review_rows = [generator.review(row_no=i * 40_000 - 2**20) for i in range(400)]
    updates = [update(i, **generator.review()) for i in range(200)]
    csv_contents = [
        "".join(f"{record}\n" for record in [CSV_HEADER, *generator.csv_records(n)])
        for n in (0, 1, 30, 200)
    ]
    return {
        "reviews": generator.shuffled(review_rows),
        "review_updates": generator.shuffled(updates + updates[::9]),
        "csv_files": [
            {"file_no": i, "content": content} for i, content in enumerate(csv_contents)
        ],
        "tsv_lines": generator.shuffled(
            number_lines([EXPORT_HEADER, *generator.export_lines(250)])
        ),
        "scored_lines": generator.shuffled(
            number_lines([generator.scored_line() for _ in range(200)])
        ),
        "cluster_lines": generator.shuffled(
            number_lines([generator.cluster_line() for _ in range(200)])
        ),
        "indexed_reviews": [generator.document(i) for i in range(60, 360)],
        "search_requests": [generator.request(i) for i in range(150)],
    }


class _EdgeCaseGenerator(random.Random):
    def shuffled(self, rows: list) -> list:
        return self.sample(rows, len(rows))

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def skewed(self, n_keys: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(n_keys)

    def text(self, theme_index: int) -> str | None:
        words = self.choices(
            THEMES[theme_index % 3] * 3 + ["the", "unheard", *THEMES[0]],
            k=self.randrange(1, 9),
        )
        return self.choice(EDGE_CASE_TEXTS) if self.random() < 0.3 else " ".join(words)

    def review(self, row_no: int | None = 0) -> dict:
        app_id = self.skewed(14)
        recommended = self.random() < 0.65
        updated_at = self.rarely(
            1_704_000_000 + self.randrange(30) * 10_800,
            0,
            -1,
            2**63 - 1,
            -(2**63),
            253_370_764_799,
        )
        row = review(
            app_id=app_id,
            app_name=self.rarely(
                f"Game {app_id}",
                "",
                "game 0",
                "Game 0 ",
                'The "Best", Inc.',
                "Two\nlines\there",
            ),
            review_id=self.skewed(220),
            language=self.rarely("english", "English", "french", "", "a|b"),
            review=self.text(app_id + recommended),
            timestamp_created=self.rarely(
                self.randrange(1_640_000_000, 1_690_000_000), 0, -1, 253_402_300_800
            ),
            timestamp_updated=updated_at,
            recommended=recommended,
            votes_helpful=self.rarely(self.randrange(3), 2**32 - 1, -40),
            weighted_vote_score=self.choice([0.0, 0.5, self.random()]),
            comment_count=self.randrange(4) * (app_id % 2),
            store_purchase=self.random() < 0.7,
            received_for_free=self.random() < 0.2,
            author_id=self.skewed(90),
            author_num_games_owned=self.randrange(9),
            author_num_reviews=self.randrange(5) * (app_id % 3),
            author_playtime_forever=self.rarely(
                float(self.randrange(4) * 50), 0.025, 12.125, 1e9, -0.0
            ),
            author_playtime_at_review=self.randrange(5) / 2,
        )
        return {
            name: None if self.random() < 0.05 else value for name, value in row.items()
        } | {"row_no": row_no}

    def damaged(self, fields: list[str]) -> list[str]:
        if self.random() < 0.25:
            fields[self.randrange(len(fields))] = self.choice(UNPARSABLE_VALUES)
        return self.rarely(
            fields, fields[:6], fields[:-4], fields[:-3], fields[:-1], [*fields, ""]
        )

    def raw_review(self) -> list[str]:
        return self.damaged(
            row_to_fields(self.review(self.rarely(self.randrange(40), None)))
        )

    def csv_records(self, count: int) -> list[str]:
        return [
            self.rarely(
                format_csv_record(self.raw_review()), CSV_HEADER, "x,app_id", "7"
            )
            for _ in range(count)
        ]

    def export_lines(self, count: int) -> list[str]:
        return [
            self.rarely(
                format_export_line(self.raw_review()), EXPORT_HEADER, "", "\t" * 23
            )
            for _ in range(count)
        ]

    def document(self, review_id: int) -> dict:
        app_id = self.skewed(8)
        cluster_id = self.skewed(13)
        values = (
            self.text(cluster_id),
            app_id,
            self.choice([0.0, 10.0, 10.02, 99.5]),
            20.125,
            120.0,
            40,
        )
        row = {
            name: self.rarely(value, None)
            for name, value in zip(SCORED.names[1:], values)
        }
        return {"review_id": review_id, **row, "cluster_id": cluster_id}

    def scored_line(self) -> str:
        return "\t".join(
            map(
                _remove_tabs_and_newlines,
                self.damaged(row_to_fields(self.document(self.skewed(120)))[:-1]),
            )
        )

    def cluster_line(self) -> str:
        line = ",".join(
            self.damaged(
                [str(self.skewed(120)), self.rarely(str(self.randrange(13)), "")]
            )
        )
        return self.rarely(line, "review_id,cluster_id", "", '"1","2"')

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "app_id": self.choice([None, None, 0, 3, 99]),
            "review_score": self.choice([None, None, None, 0.0, 10.02, 10.021]),
            "term": self.choice(
                [None, None, None, "story", "lag", "don't", "Story", "", "two words"]
            ),
            "max_hits": self.choice([None, None, -1, 0, 1, 3, 16, 50, 2**31 - 1]),
        }
