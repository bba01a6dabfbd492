"""Generate a small synthetic site dataset of edge cases for the tests.

Record, author, topic, address and moderator each have one hot key with a third of the rows. Thresholds can be
negative or NaN, scores infinite, sequence numbers sparse and negative, and parent references cyclic. JSON lines
and request paths include deliberately malformed values.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from anteroom.rules import COMMANDS, EDITABLE_COLUMNS, SCORES, VIEWS
from anteroom.sources import schemas
from tests.support import make_arrow_table

NAN, INF = float("nan"), float("inf")

TYPES = [
    ("Comment", 2, None, "flat", None, None, True),
    ("Note", 2, "Comment", "flat", -1.0, NAN, True),
    ("a b/c=é", 1, "Loop", "flat", 0.7, -2.0, False),
    ("Wiki", 5, "Ghost", "versioned", 0.0, 5.0, True),
    ("Review", 3, "Wiki", "versioned", -0.5, 10.0, False),
    ("Loop", 4, "a b/c=é", "Flat", 2.0, 0.0, True),
    ("Unused", 0, "Unused", "flat", 1.0, 1.0, False),
]
FLAT_TYPES = [
    "Comment",
    "Comment",
    "Note",
    "a b/c=é",
    "Loop",
    "comment",
    "",
    "007",
    "Wiki",
]
HISTORY_TYPES = ["Wiki", "Wiki", "Review", "Legacy", "Comment"]
TEXTS = [
    None,
    "",
    " ",
    "Hello",
    "hello HTTP://x.example",
    "ÉCOLE école",
    "Фу фу",
    "100%_",
    "é 🙂",
    "a\nb",
]
# Near a month end, a daylight saving time transition, and a cutoff exactly one day after another timestamp.
HOTSPOT_TIMESTAMPS = [
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 10, 1),
    datetime(2024, 4, 30),
    datetime(2024, 5, 1),
]
EXTRA_SCHEMAS = {
    "documents": "doc_id bigint, text string, source string",
    "pages": "page_id bigint, html string",
}


class AdversarialSiteGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def write(self, folder: Path) -> Path:
        for name, rows in self.tables().items():
            pq.write_table(
                make_arrow_table((schemas.SITE_TABLES | EXTRA_SCHEMAS)[name], rows),
                folder / f"{name}.parquet",
            )
        return folder

    def tables(self) -> dict[str, list]:
        revisions = self.revisions()
        return {
            "content_types": TYPES,
            "submissions": self.submissions(),
            "revisions": revisions,
            "stage_copies": self.copies(revisions),
            "live_copies": self.copies(revisions),
            "review_details": self.details(revisions, self.review),
            "listing_details": self.details(revisions, self.listing),
            "commands": self.log("seq", 500, self.command),
            "revision_edits": self.log("seq", 220, self.edit),
            "submission_writes": self.log(
                "write_id", 150, lambda: {"line": self.line()}
            ),
            "request_log": self.log("request_id", 400, self.request),
            "queue_searches": [self.search(search_id) for search_id in range(150)],
            "documents": [(doc_id, text, "web") for doc_id, text in enumerate(TEXTS)],
            "pages": list(enumerate(TEXTS)),
            "user_votes": self.log("vote_id", 500, self.vote),
        }

    def hot(self, upper_bound: int):
        """Return the hot key 1 with probability 1/3, otherwise null or another id below ``upper_bound``."""
        return (
            1
            if self.random.random() < 1 / 3
            else self.pick([None, *range(2, upper_bound)])
        )

    def key(self, item_types: list[str]) -> dict:
        if self.random.random() < 1 / 3:
            return {"item_type": item_types[0], "id": 1}
        return {
            "item_type": self.pick(item_types),
            "id": self.pick([*range(1, 14), 2**62 + 1]),
        }

    def time(self) -> datetime:
        start = self.pick(HOTSPOT_TIMESTAMPS)
        quarter_hours = self.pick([0, 0, *range(30)])
        return start + timedelta(
            minutes=15 * quarter_hours, microseconds=self.pick([0, 0, 0, 1, 999_999])
        )

    def scores(self) -> dict:
        return {
            "spam_score": self.pick(
                [0.0] * 8 + [None, NAN, -3.0, 4.99, 5.0, 10.0, 25.0, INF, -INF]
            ),
            "moderation_score": self.pick(
                [0.0, 0.0, 1.0, 1.0, 1.0, 2.0, 0.7, None, NAN, -1.0, -5.0, INF]
            ),
        }

    def content(self) -> dict:
        return self.scores() | {
            "created": self.pick([None, *(self.time() for _ in range(9))]),
            "author_id": self.hot(25),
            "lang": self.pick([None, "", "en", "en", "EN"]),
            "title": self.pick(TEXTS),
            "body": self.pick(TEXTS),
        }

    def submissions(self) -> list[dict]:
        keys = sorted(
            {(self.pick(FLAT_TYPES), self.random.randrange(-2, 70)) for _ in range(500)}
            | {("Comment", 1)}
        )
        addresses = [None, "", *(f"192.0.2.{host}" for host in range(60))]
        return [
            self.content()
            | {
                "item_type": item_type,
                "id": item_id,
                "topic_id": self.hot(12),
                "parent_id": self.pick(
                    [
                        None,
                        None,
                        1,
                        item_id,
                        item_id + 1,
                        item_id - 1,
                        item_id - 1,
                        item_id - 1,
                        999,
                    ]
                ),
                "tags": self.pick([None, [], ["a", None, "a"], ["b"]]),
                "client": self.pick(
                    [
                        None,
                        *(
                            {"address": self.pick(addresses), "agent": "x"}
                            for _ in range(5)
                        ),
                    ]
                ),
            }
            for item_type, item_id in keys
        ]

    def revisions(self) -> list[dict]:
        rows = {}
        for _ in range(400):
            key = self.key(HISTORY_TYPES)
            version = self.random.randrange(
                -1, 200 if key == {"item_type": "Wiki", "id": 1} else 8
            )
            last_edited = self.pick([None, *(self.time() for _ in range(20))])
            rows[*key.values(), version] = (
                key | self.content() | {"version": version, "last_edited": last_edited}
            )
        return list(rows.values())

    def copies(self, revisions: list[dict]) -> list[dict]:
        sorted_sample = sorted(
            self.random.sample(revisions, len(revisions) // 2),
            key=lambda row: row["version"],
        )
        latest_rows = {
            (row["item_type"], row["id"]): row for row in sorted_sample
        }.values()
        overrides = [{}, {}, {}, {"title": None}, {"spam_score": NAN}, {"version": 99}]
        return [row | self.pick(overrides) for row in latest_rows] + [
            revisions[0] | {"id": self.pick([500, 501])}
        ]

    def details(self, revisions: list[dict], make_details) -> list[dict]:
        orphan = revisions[0] | {"id": 600}
        return [
            row | make_details()
            for row in [*self.random.sample(revisions, len(revisions) // 2), orphan]
        ]

    def review(self) -> dict:
        subject_id = self.hot(5)
        rating = self.pick([None, 0, 1, 4, 5, 9])
        return {
            "subject_id": subject_id,
            "rating": rating,
            "aspects": self.pick([None, [None, "a"]]),
        }

    def listing(self) -> dict:
        price = self.pick([None, Decimal("99.99"), Decimal("100.00")])
        place = self.pick(
            [None, {"town": None, "district": 3}, {"town": "Ash", "district": None}]
        )
        return {"price": price, "place": place}

    def log(self, id_col: str, num_entries: int, make_entry) -> list[dict]:
        rows = [
            make_entry()
            | {id_col: entry_id, "ts": self.time(), "received_at": self.time()}
            for entry_id in self.random.sample(range(-500, 3000), num_entries)
        ]
        rows += self.random.sample(rows, num_entries // 10) + [rows[0]] * 30
        self.random.shuffle(rows)
        return rows

    def command(self) -> dict:
        key = self.key(self.pick([FLAT_TYPES, HISTORY_TYPES]))
        commands = [*COMMANDS[:4] * 3, "Approve", "update", ""] + ["delete"] * (
            key != {"item_type": "Comment", "id": 1}
        )
        expected_state = self.pick([*VIEWS, *VIEWS, "any", "pending"])
        return key | {
            "moderator_id": self.hot(30),
            "expected_state": expected_state,
            "command": self.pick(commands),
        }

    def edit(self) -> dict:
        key = self.key(HISTORY_TYPES)
        is_hot_key = key == {"item_type": "Wiki", "id": 1}
        actions = ["new_version", "update", "delete_version"] * 4 + [
            "UPDATE",
            "approve",
        ]
        actions += [] if is_hot_key else ["delete_all"]
        fields = self.random.sample(
            [*EDITABLE_COLUMNS, "lang", "author_id", None], self.random.randrange(6)
        )
        version = self.pick([None, *(range(194, 210) if is_hot_key else range(9))])
        row = key | self.content() | {"action": self.pick(actions), "version": version}
        return row | {"set_fields": self.pick([None, fields, fields])}

    def vote(self) -> dict:
        return self.key(FLAT_TYPES) | {
            "user_id": self.hot(8),
            "vote": self.pick([1, 1, 1, -1, -1, 0, 2, None]),
        }

    def request(self) -> dict:
        command = self.command()
        path = "{item_type}/{id}/{expected_state}/{command}".format(**command)
        malformed = [
            None,
            "",
            f"/{path}",
            f"{path}/",
            f"?{path}",
            path.replace("/1", "/１"),
            path.replace("/1/", "/1\n/"),
        ]
        well_formed = [
            path,
            f"{path}&ajax=1",
            f"{path}?next=a/b",
            path.replace("/1", "/001"),
        ]
        return {
            "moderator_id": command["moderator_id"],
            "path": self.pick(well_formed * 8 + malformed),
        }

    def line(self) -> str | None:
        fields = {
            "title": self.pick(TEXTS),
            "body": self.pick(TEXTS),
            "extra": {"id": "x"},
        }
        fields |= {
            score: self.pick([None, 0, 1, 0.7, 10.0, 1e300, -2.5]) for score in SCORES
        }
        payload = self.key(FLAT_TYPES) | dict(
            self.random.sample(list(fields.items()), self.random.randrange(5))
        )
        invalid_fields = [{"id": value} for value in ("7", 7.0, 2**63, None)]
        invalid_fields += [{"item_type": 3}, {"title": 5}, {"spam_score": "1"}]
        line = json.dumps(
            payload | self.pick([{}] * 25 + invalid_fields),
            ensure_ascii=self.pick([True, False]),
        )
        malformed = [
            None,
            "",
            "null",
            line[:-1],
            f"{line} x",
            f"{line},1",
            f"[{line}]",
            f"{line}]",
        ]
        return self.pick([line] * 25 + [f" {line}\n", *malformed])

    def search(self, search_id: int) -> dict:
        return {
            "search_id": search_id,
            "item_type": self.pick(["All", "All", *FLAT_TYPES, *HISTORY_TYPES]),
            "state": self.pick(
                [None, "approved", "approved", "unapproved", "spam", "Approved"]
            ),
            "page": self.pick([None, -1, 0, 0, 1, 2, 5, 9, 2**31 - 1]),
            "author_id": self.pick([None, None, None, 1, 2]),
            "lang": self.pick([None, None, "", "en"]),
            "term": self.pick(
                [None] * 6 + ["", "HELLO", "École", "фу", "ФУ", "%", "_", "."]
            ),
        }
