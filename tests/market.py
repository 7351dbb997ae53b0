"""A small ratings dataset covering edge cases. All rows, including corrupted ones, are synthetic.

It includes skewed business and user keys, many businesses with identical rater sets, a long chain
of overlapping rater sets, IDs that differ only in case, whitespace or Unicode normalization,
missing, infinite or out-of-range ratings, and duplicate, tied and late-arriving events.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from corate.sources.tables import SCHEMAS, table_path

HEADER = "user_id, business_id, stars"
START = datetime(2025, 3, 3, tzinfo=UTC)
EDGE_CASE_IDS = [
    "",
    " a",
    "a ",
    "A",
    "a",
    "-a",
    "_c",
    '"q"',
    "é",
    "é",
    "￮",
    "\U0001f600",
]
EDGE_CASE_STARS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -1.0,
    0.0,
    10.0,
    3.3,
    4.1,
]
EDGE_CASE_LINES = [
    "",
    "u1",
    "u1;b1;4.0",
    "u2,b2",
    ",b1,4",
    "u1,,4",
    "u3,b3,",
    "u3,b4,NaN",
    "u3,b5,4 stars",
    "u3,b6,1e1",
    "u3,b7,4.",
    "u3,b8,4\t",
    "u3,b9,4\n",
    "u4,b3, 2.5 ",
    "u4,b4,-1,and, some, words",
    '"u5","b5","4.0"',
    " , ,3",
    HEADER,
]
_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: str | Path, table_name: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the schema of ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], _TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: str | Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    users = [f"u{n}" for n in range(90)] + EDGE_CASE_IDS
    businesses = [f"b{n}" for n in range(50)] + EDGE_CASE_IDS + ["b" * 2000]
    hot_businesses = ["hub0", "hub1", "hub2"]
    hot_users = ["heavy0", "heavy1"]
    same_rater_businesses = [f"copy{n}" for n in range(26)]

    def sample_stars() -> float | None:
        return rng.choice(
            EDGE_CASE_STARS if rng.random() < 0.06 else [1.0, 2.0, 3.5, 4.0, 5.0, 5.0]
        )

    def sample_user() -> str | None:
        return rng.choice(users + hot_users * 12 + [None, "stranger0", "stranger1"] * 3)

    def sample_business() -> str | None:
        return rng.choice(
            businesses
            + hot_businesses * 10
            + same_rater_businesses[:8]
            + [None, "new0", "new1"] * 3
        )

    pairs = [
        (u, b)
        for u in users
        for b in rng.sample(businesses, rng.choice([0, 1, 2, 4, 9]))
    ]
    pairs += [
        (u, b) for b in hot_businesses for u in users + hot_users if rng.random() < 0.6
    ]
    pairs += [(u, b) for u in hot_users for b in businesses if rng.random() < 0.6]
    pairs += [(u, b) for u in ("heavy0", "u1", "u2") for b in same_rater_businesses]
    pairs += [(u, f"lone{n}") for n in range(14) for u in hot_users[: 1 + n % 2]]
    chain_ids = rng.sample(range(30), 30)
    pairs += [
        (f"walker{n + step}", f"link{chain_ids[n]}")
        for n in range(30)
        for step in range(3)
    ]
    pairs += rng.sample(pairs, 60) + [(None, "b1"), ("u1", None), (None, None)]
    rng.shuffle(pairs)
    rating_ids = rng.sample(range(-500, 5000), len(pairs))
    train = [
        (rating_id, *pair, sample_stars()) for rating_id, pair in zip(rating_ids, pairs)
    ]

    query_pairs = [(sample_user(), sample_business()) for _ in range(260)] + rng.sample(
        pairs, 40
    )
    validation = [(*pair, sample_stars()) for pair in query_pairs + query_pairs[:20]]
    validation += validation[:15]

    def sample_timestamp() -> datetime:
        return START + timedelta(hours=12 * rng.randrange(30))

    feed = []
    for event_id, pair in enumerate(
        rng.choices(query_pairs[:120] + pairs[:120], k=400)
    ):
        withdrawn = rng.random() < 0.25
        rated_at = sample_timestamp()
        received_at = rated_at + timedelta(
            hours=rng.choice([-1, 0, 0, 12, 24, 25, 300])
        )
        rating = None if withdrawn and rng.random() < 0.8 else sample_stars()
        feed.append((event_id, *pair, rating, withdrawn, rated_at, received_at))
    requests = [
        (n, *pair, sample_timestamp())
        for n, pair in enumerate(rng.choices(query_pairs[:150], k=200))
    ]

    def to_csv_lines(ratings: list[tuple]) -> list[tuple]:
        texts = [
            ",".join("" if f is None else str(f) for f in row[-3:]) for row in ratings
        ]
        texts = [
            HEADER,
            *rng.sample(texts + EDGE_CASE_LINES, len(texts) + len(EDGE_CASE_LINES)),
        ]
        numbered_lines = [
            (100 + 3 * n, f"part{n // 200}.csv", text) for n, text in enumerate(texts)
        ]
        return rng.sample(numbered_lines, len(numbered_lines))

    return {
        "ratings_train": train,
        "ratings_val": validation,
        "train_lines": to_csv_lines(train),
        "val_lines": to_csv_lines(validation),
        "rating_feed": rng.sample(feed + feed[:40], 440),
        "score_requests": rng.sample(requests + requests[:20], 220),
        "business_pairs": [(sample_business(), sample_business()) for _ in range(300)],
        "user_pairs": [(sample_user(), sample_user()) for _ in range(300)],
        "ratings_imported": train[:100]
        + [(n, "bulk", f"clone{n % 30}", 3.0) for n in range(40)],
    }
