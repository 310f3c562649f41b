"""Generate a synthetic dataset with a high density of edge cases.

Values are sampled from small pools, so ties, renames, duplicates and boundary timestamps are
frequent. The malformed payloads and lines are intentional.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.support import at, delivery, dump_line, event, write_dataset

LOGINS = [
    *(
        "ana",
        "Ana",
        " ana",
        "",
        "zoë",
        "😀",
        "～",
        'a,"b"',
        "two\nlines",
        "null",
        "\\N",
    ),
    *("ci[bot]", "[bot]", "CI[BOT]", "[bot]x", None),
    *(f"dev{i}" for i in range(60)),
]
REPOS = [
    *(
        "acme/lora",
        "Acme/LoRA",
        "acme/agent-hub",
        "agent/site",
        "x/notify-tuner",
        "x/fast.cpp",
    ),
    *(
        "x/fast-cpp",
        "x/fastxcpp",
        "serve/kit",
        "x/serve_kit",
        "x/serve-kit",
        "x/flora",
        "lora",
    ),
    *(
        "x/lora2",
        "x/agents-agent",
        "ü/Übung-lora",
        'q/"lora",\r\n',
        "x/c++",
        "x/100%",
        "a/b/tools",
    ),
    *("", "/", "tools", "shop/web-tools", "shop/tools.web", None),
    *(f"lab{i % 4}/tuner-{i}" for i in range(8)),
    *(f"misc/site-{i}" for i in range(20)),
]
EVENT_TYPES = [
    *(
        "PushEvent",
        "PullRequestEvent",
        "PullRequestReviewEvent",
        "WatchEvent",
        "ForkEvent",
    )
    * 3,
    *(
        "ReleaseEvent",
        "IssuesEvent",
        "IssueCommentEvent",
        "CreateEvent",
        "pushevent",
        "",
        None,
    ),
]
TIMESTAMPS = [
    *("2001-01-01 00:00", "2020-12-31 23:30", "2021-01-01 00:00", "2021-12-31 23:30"),
    *("2022-02-01 00:00", "2023-11-05 01:00", "2024-02-29 23:30", "2024-03-10 02:00"),
    *("2024-03-11 00:00", "2025-03-31 23:30", "2025-09-30 23:30", "2025-12-31 23:30"),
    *("2026-03-02 00:00", "2026-03-31 23:30", "1582-10-10 00:00", "9998-12-01 00:00"),
]
TIME_OFFSETS = [
    *(
        timedelta(0),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(microseconds=-1),
    ),
    *(
        timedelta(minutes=30),
        timedelta(minutes=30, microseconds=1),
        timedelta(minutes=60),
    ),
    *(timedelta(days=28), timedelta(days=30), timedelta(days=30, microseconds=1)),
]
MISFILED_SHARDS = [
    "202012",
    "202101",
    "202306",
    "202307",
    "202601",
    "202602",
    "202603",
    "202604",
]
BAD_LINES = [
    *(
        "",
        " \t ",
        "null",
        "503",
        '"text"',
        "[]",
        f"[{dump_line()}]",
        "<html>gateway</html>",
    ),
    *(
        dump_line()[:-1],
        dump_line() + " x",
        dump_line() * 2,
        f"{dump_line()},{dump_line()}",
    ),
    *(
        dump_line() + "]",
        dump_line().replace('"', "'"),
        "{}",
        '{"a":{"created_at":"x"}}',
    ),
]
BAD_TIMESTAMPS = [
    *(None, "", "soon", 5, {"at": 1}, "2023-02-29T10:00:00Z", "2024-13-01T00:00:00Z"),
    *(
        "2024-02-10T24:00:00Z",
        "2024-02-10T12:00:60Z",
        "2024-02-10T12:00:00",
        "2024-02-10",
    ),
    *("2024-02-10 12:00:00Z", "2024-02-10T12:00:00+0200", "2024-02-10T12:00:00Z\n"),
    *("2024-02-10T12:00:00.Z", "2024-02-10T12:00:00+25:00", "2024-2-10T12:00:00Z"),
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    events = [_random_event(rng) for _ in range(2500)]
    events += rng.choices(events, k=100)
    events += [event(f"fan{i}", "x/flora", "WatchEvent") for i in range(9)]
    return write_dataset(
        output_dir,
        archive_events=events,
        archive_lines=_random_lines(rng),
        event_deliveries=[
            delivery(delivery_id, _random_event(rng), rng.random() < 0.3)
            for delivery_id in rng.sample(range(1000), 400)
        ],
        draft_keywords=_make_draft_rules(),
        user_profiles=[
            _random_profile(rng, fetch_id) for fetch_id in rng.sample(range(1000), 200)
        ],
        places=[
            {
                "spelling": text,
                "city": city,
                "country": "Erewhon",
                "latitude": 1.5,
                "longitude": lon,
            }
            for text, city, lon in [
                ("åby", "Åby", 2.0),
                ("aaby", "Åby", 2.0),
                ("ur", "Ur", 3.0),
            ]
        ],
        account_labels=[
            {
                "login": login,
                "automated": rng.random() < 0.4,
                "holdout": rng.random() < 0.3,
            }
            for login in ["never-seen", "ci[bot]", *LOGINS[16:56]]
        ],
        repo_labels=[
            {
                "repo_name": name,
                "about_ai": rng.random() < 0.5,
                "holdout": rng.random() < 0.3,
            }
            for name in ["never/seen", *REPOS[:25:2]]
        ],
    )


def _skewed_choice(rng: Random, pool: list):
    return pool[int(len(pool) * rng.random() ** 3)]


def _random_timestamp(rng: Random):
    return at(rng.choice(TIMESTAMPS)) + rng.choice(TIME_OFFSETS)


def _random_event(rng: Random) -> dict:
    row = event(
        _skewed_choice(rng, LOGINS),
        _skewed_choice(rng, REPOS),
        rng.choice(EVENT_TYPES),
        str(_random_timestamp(rng)) if rng.random() < 0.95 else None,
        shard=rng.choice(MISFILED_SHARDS) if rng.random() < 0.15 else None,
        event_id=rng.randrange(-50, 900),
        account_id=rng.choice([None, *range(30)]),
        repo_id=_skewed_choice(rng, [0, None, *range(1, 400)]),
        payload=_random_payload(rng),
    )
    return row if rng.random() < 0.97 else {**row, rng.choice(["actor", "repo"]): None}


def _random_payload(rng: Random) -> str | None:
    pull_request = {
        "id": rng.choice([None, *range(6)]),
        "user": {"login": _skewed_choice(rng, LOGINS)},
        "title": rng.choice(["tune the adapter", "fix the menu", None]),
        "merged": rng.choice([True, False, None]),
        "additions": rng.choice([None, 0, 5, 2**40]),
        "base": {"repo": {"language": rng.choice([None, "Go", "go", "C++", ""])}},
    }
    payload = json.dumps(
        {
            "action": rng.choice(["opened", "opened", "closed", None]),
            "pull_request": pull_request,
            "forkee": {"id": rng.choice([None, "7", 2.5, *range(400)])},
        }
    )
    return rng.choice(
        [payload] * 20 + [None, "", "[]", payload[:-1], payload + "}", f"[{payload}]"]
    )


def _random_lines(rng: Random) -> list[dict]:
    valid_lines = [
        dump_line(
            _skewed_choice(rng, LOGINS),
            _skewed_choice(rng, REPOS),
            _random_timestamp(rng).isoformat()
            + rng.choice(["Z", "Z", "+05:30", "-08:00"]),
            **rng.choice(
                [
                    {"id": str(event_id), "type": rng.choice(EVENT_TYPES)},
                    {"id": event_id, "payload": {"type": "inner", "created_at": None}},
                    {"id": "x1", "actor": "bare"},
                    {"id": None, "actor": [{"login": "listed"}], "org": 5},
                    {"actor": {"id": "not a number", "login": "ana"}},
                ]
            ),
        )
        for event_id in range(300)
    ]
    lines = [
        *valid_lines,
        *valid_lines[:10],
        f" \t{valid_lines[0]} ",
        dump_line(time="2024-02-10T12:00:00.123456789Z"),
    ]
    lines += BAD_LINES + [dump_line(time=timestamp) for timestamp in BAD_TIMESTAMPS]
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(["a.json", "b.json.gz"]),
            "line": line,
        }
        for line_id, line in enumerate(lines)
    ]


def _make_draft_rules() -> list[dict]:
    rules = [
        *((" LoRA ", None), ("lora", 4.0), ("c++", 2.0), ("%", 0.5), ("agent.*", 3.0)),
        *(("tuner", 0.0), ("tuner", 2.5), ("site", -1.0), (None, 2.0), ("  ", None)),
        *(("web", 0.5), ("ÜBUNG", 6.0), ("(", 1.0), ("\tlora", 1.0), ("a", 0.25)),
    ]
    return [
        {"rule_id": rule_id, "keyword": keyword, "multiplier": multiplier}
        for rule_id, (keyword, multiplier) in enumerate(rules)
    ]


def _random_profile(rng: Random, fetch_id: int) -> dict:
    return {
        "fetch_id": fetch_id,
        "login": _skewed_choice(rng, LOGINS) or "",
        "fetched_at": _random_timestamp(rng),
        "is_open": rng.random() < 0.8,
        "company": rng.choice(
            [None, "", "@", " @Acme ", "ACME", "@@acme", "@ acme", "Öl AG"]
        ),
        "location_text": rng.choice(
            [None, "", " ÅBY , Erewhon", "aaby", "Aby", "ur,,", ",ur"]
        ),
        "hireable": rng.choice([True, True, False, None]),
        "followers": rng.choice([None, 0, 12]),
    }
