"""Small raw test tables with far more dirty data and skew than production tables.

All values, including the deliberately malformed timestamps, IP addresses and JSON, are synthetic
test data.
"""

import random
from datetime import date, datetime, timedelta
from itertools import cycle

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "N/A",
        "Overall",
        "null",
        "NULL",
        "007",
        "#hash",
        "a,b",
    ),
    *(
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        "ends\\",
        '\\"',
        "two\nlines",
        "crlf\r\nend",
        "cr\r",
    ),
    *(
        "größe",
        "Zoë",
        "zebra",
        "Zebra",
        "\uff5e",
        "\U0001f600",
        "tab\there",
        "x" * 5000,
    ),
]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "2023-01-15",
        "2023-01-15T10:00:00",
        "2023-1-15 10:00:00",
        "2023-01-15 10:00",
    ),
    *(
        "2023-01-15 24:00:00",
        "2023-01-15 10:00:60",
        "2022-02-29 10:00:00",
        "2023-01-00 10:00:00",
    ),
    *(" 2023-01-15 10:00:00", "2023-01-15 10:00:00\n", "2023-01-15 10:00:00.", "2023"),
    *("2023-01-15 10:00:00.1234567", "2023-01-15 10:00:00Z", "٢٠٢٣-01-15 10:00:00"),
]
IP_ADDRESSES = [
    *(
        "0.0.0.0",
        "10.0.0.1",
        "10.0.0.200",
        "10.0.1.5",
        "10.1.0.0",
        "10.2.255.255",
        "11.0.0.1",
    ),
    *(
        "255.255.255.255",
        None,
        "",
        "10.0.0.01",
        "10.0.0.256",
        "10.0.0",
        "10.0.0.1\n",
        "10.0.0.1.1",
    ),
]
REFERRERS = [
    *(
        "https://WWW.Fernwick.example/a?b",
        "http://chirp.example#x",
        "https://chirpXexample/",
    ),
    *("https://pixfeed.example/worklink", "wor\u212alink", "https://ÄB.example"),
    *("app://", "a://b://c"),
]
METADATA = [
    *(
        None,
        "",
        "{}",
        " { } ",
        "[]",
        '[{"price": "1"}]',
        "null",
        '"text"',
        "{'price': '1'}",
    ),
    *(
        '{"price": "4.50", "item_name": "a \\"b\\" é"}',
        '{"price": "1"} trailing',
        '{"price": "1',
    ),
    *(
        '{"a": "1"},{"b": "2"}',
        '{"a": "1"}]',
        '{"side": "a", "side": "b"}',
        '{"a": null}',
    ),
    *('{"nested": {"price": "9"}, "n": 3}', '{"Price": "2", "": "empty key"}'),
]
PAGES = [
    "/",
    "/",
    "/signup",
    "/signup",
    "/checkout",
    "/login",
    "/contact",
    "/watch/1",
    "/Signup",
]
MINUTES = [None, "", "7", "12:30", "1:90", "1:", "1:2:3", "9" * 25, "٣"]
EVENT_NAMES = ["page_view", "visited_signup", "signup", "purchase", "Signup", "", None]

# The second week has no data, and the last dates fall after the report date.
DAYS = [date(2022, 12, 30), date(2022, 12, 31), date(2023, 1, 1), date(2023, 1, 3)]
DAYS += [date(2023, 1, day) for day in (22, 23, 24, 28, 30, 31)] + [date(2023, 2, 2)]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every raw table, keyed by table name."""
    builders = [
        _web_events,
        _devices,
        _ip_ranges,
        _app_events,
        _task_changes,
        _player_seasons,
    ]
    builders += [
        _teams,
        _games,
        _game_details,
        _actor_films,
        _arena_matches,
        _match_details,
    ]
    builders += [_experiment_exposures]
    return {builder.__name__[1:]: builder(random.Random(7)) for builder in builders}


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 10
    return rng.sample(rows, len(rows))


def _web_events(rng: random.Random) -> list[dict]:
    users = [
        None,
        "",
        " u1",
        "18446744073709551616",
        "\U0001f600",
        *(f"u{n}" for n in range(150)),
    ]
    invalid_timestamps = cycle(INVALID_TIMESTAMPS)
    rows = []
    for i in range(900):
        is_hot_key = i % 3 == 0
        day = rng.choice(DAYS[-3:-1] if is_hot_key else DAYS)
        time_of_day = rng.choice(
            ["00:00:00", "23:59:59", *[f"10:00:{rng.randrange(60):02}"] * 6]
        )
        timestamp = (
            f"{day} {time_of_day}{rng.choice(['', '.5', '.500', '.000001', '.999999'])}"
        )
        rows.append(
            {
                "user_id": "monitor" if is_hot_key else rng.choice(users),
                "device_id": rng.choice(
                    [None, "unknown", *["d0"] * 6, f"d{rng.randrange(30)}"]
                ),
                "referrer": rng.choice(REFERRERS * 3 + EDGE_CASE_STRINGS),
                "host": rng.choice(
                    ["www.fernwick.example"] * len(EDGE_CASE_STRINGS)
                    + EDGE_CASE_STRINGS
                ),
                "url": rng.choice(PAGES * 6 + EDGE_CASE_STRINGS),
                "event_time": timestamp if i % 20 != 1 else next(invalid_timestamps),
                "ip": rng.choice(IP_ADDRESSES),
                "load_date": day + timedelta(rng.choice([0, 0, 0, 0, 2, -1])),
            }
        )
    # Add enough users on the same funnel path, across the year boundary, to meet report thresholds.
    for i in range(107):
        day = DAYS[1 + i % 2]
        visit = {
            "user_id": f"v{i}",
            "device_id": "d0",
            "host": "h",
            "load_date": DAYS[3],
        }
        rows.append({**visit, "url": "/", "event_time": f"{day} 09:00:00"})
        rows.append(
            {**visit, "url": "/signup", "event_time": f"{day} 09:01:{i % 40:02}"}
        )
    # Add a load batch in which exactly 1 of 50 rows is invalid.
    batch = [{**rows[-1], "load_date": date(2023, 2, 20)}] * 49
    return _add_duplicates(rng, rows) + batch + [{**batch[0], "host": None}]


def _devices(rng: random.Random) -> list[dict]:
    rows = [
        {
            "device_id": f"d{i}",
            "browser_type": (
                "Brindle" if i == 0 else EDGE_CASE_STRINGS[i % len(EDGE_CASE_STRINGS)]
            ),
            "os_type": rng.choice(["Drovid", "Pomos Touch", "drovid", "N/A", None]),
            "device_type": rng.choice(EDGE_CASE_STRINGS[:8]),
        }
        for i in range(30)
    ]
    return _add_duplicates(rng, rows)


def _ip_ranges(rng: random.Random) -> list[dict]:
    base_ip = 10 << 24
    ranges = [
        (-5, 0, "Zeroland"),
        (base_ip, base_ip + (3 << 16) - 1, "Outer"),
        (base_ip + 1, base_ip + 255, "Inner"),
        (base_ip + 100, base_ip + 199, "Innermost"),
        (base_ip + 256, base_ip + 511, None),
        (base_ip + 300, base_ip + 10, "Backwards"),
        (2**32 - 1, 2**63 - 1, "Lastland"),
    ]
    return [dict(zip(("ip_from", "ip_to", "country"), ip_range)) for ip_range in ranges]


def _app_events(rng: random.Random) -> list[dict]:
    rows = [
        {
            "user_id": rng.choice([None, "", "é", "u1", "u1", f"u{rng.randrange(9)}"]),
            "event_name": rng.choice(EVENT_NAMES),
            "event_value": rng.choice(EDGE_CASE_STRINGS[:3]),
            "metadata": METADATA[i % len(METADATA)],
            "event_ts": datetime(
                2023, 1, rng.choice([1, 2, 9]), rng.choice([0, 23]), 59
            ),
        }
        for i in range(200)
    ]
    return _add_duplicates(rng, rows) + [{"event_ts": datetime(2023, 1, 12)}]


def _experiment_exposures(rng: random.Random) -> list[dict]:
    variants = ["blue", "red", "blue", "red", "green"]
    rows = []
    for i in range(90):
        user = rng.randrange(16)
        assigned_variant = (
            variants[user % len(variants)] if user < 14 else rng.choice(variants)
        )
        rows.append(
            {
                "exposure_id": 1000 - 3 * i,
                "user_id": rng.choice([f"u{user}"] * 9 + [None]),
                "experiment": rng.choice(
                    ["lesson_button"] * 6 + ["Lesson_Button", "other", None]
                ),
                "variant": rng.choice([assigned_variant] * 9 + ["Blue", "", None]),
                "exposed_at": datetime(2022, 12, 31, 23, 59)
                + timedelta(rng.choice([0, 2, 9, 40])),
            }
        )
    return _add_duplicates(rng, rows)


def _task_changes(rng: random.Random) -> list[dict]:
    change_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 300)]
    rows = [
        {
            "change_id": change_id,
            "task_id": rng.choice([7, rng.randrange(-20, 20), rng.randrange(-20, 20)]),
            "op": rng.choice(
                ["create"] * 3 + ["update"] * 5 + ["delete", "Create", ""]
            ),
            "title": rng.choice([None] * 9 + EDGE_CASE_STRINGS),
            "description": rng.choice([None] * 20 + EDGE_CASE_STRINGS),
            "done": rng.choice([None, True, False]),
            "changed_at": datetime(2023, 1, rng.randrange(1, 31)),
        }
        for change_id in change_ids
    ]
    return _add_duplicates(rng, rows)


def _player_seasons(rng: random.Random) -> list[dict]:
    seasons = [1995, 1996, 2015, 2016, 2017, 2018, 2019, 2020, 2021, 2022, 2023]
    return [
        {
            "player_name": name,
            "height": rng.choice(["6-7", "6-7", "6-7", None]),
            "college": rng.choice([None, None, None, ""]),
            "draft_year": rng.choice(EDGE_CASE_STRINGS),
            "season": season,
            "gp": rng.choice([None, 82]),
            "pts": rng.choice([None, 0.0, 10.0, 10.1, 15.0, 15.1, 20.0, 20.1, 25.0]),
            "reb": rng.choice([None, 1.5]),
        }
        for name in EDGE_CASE_STRINGS[1:]
        for season in rng.sample(seasons, rng.choice([1, 1, 3, 8]))
    ]


def _teams(rng: random.Random) -> list[dict]:
    rows = [
        {
            "team_id": rng.randrange(-2, 25),
            "abbreviation": rng.choice(EDGE_CASE_STRINGS),
            "nickname": rng.choice([None, "a", "B", "\uff5e", "\U0001f600"]),
            "arena": rng.choice(EDGE_CASE_STRINGS),
            "yearfounded": rng.choice([None, 1950]),
        }
        for _ in range(60)
    ]
    return _add_duplicates(rng, rows) + [{"team_id": 99}]


def _games(rng: random.Random) -> list[dict]:
    return [
        {
            "game_id": game_id,
            "game_date_est": rng.choice(DAYS[:2]),
            "season": rng.choice([1990, 2019, 2021, 2022, 2023]),
            "home_team_id": 1,
            "visitor_team_id": 10,
            "pts_home": rng.choice([None, 0, 10, 2**31 - 1]),
            "pts_away": rng.choice([None, 10, 10]),
            "home_team_wins": rng.choice([None, 0, 1, 2]),
        }
        for game_id in [0, *range(3, 50)]
    ]


def _game_details(rng: random.Random) -> list[dict]:
    skewed_pairs = [
        (game, player) for game in (0, 1) for player in rng.sample(range(-5, 110), 80)
    ]
    sparse_pairs = [
        (rng.randrange(2, 40), rng.choice([9, rng.randrange(90, 150)]))
        for _ in range(200)
    ]
    rows = [
        {
            "game_id": game,
            "team_id": rng.choice([1, 2, 10]),
            "player_id": player,
            "team_abbreviation": rng.choice([None, "", "ONE", "ONE", "one"]),
            "player_name": rng.choice(EDGE_CASE_STRINGS),
            "start_position": rng.choice([None, "G"]),
            "comment_text": rng.choice([None, "", "DNP", "dnp", " NWT, DND "]),
            "min_played": rng.choice(MINUTES),
            "fgm": rng.choice([None, 1, 2]),
            "pts": rng.choice([None, None, -1, 0, 10, 10]),
        }
        for game, player in skewed_pairs + sparse_pairs
    ]
    chain_rows = [
        {"game_id": 100 + i, "team_id": 1, "player_id": player}
        for i in range(4)
        for player in (900 - i, 899 - i)
    ]
    return (
        _add_duplicates(rng, rows)
        + chain_rows
        + [{"game_id": 41, "team_id": 1, "player_id": 2**63 - 1}]
    )


def _actor_films(rng: random.Random) -> list[dict]:
    return [
        {
            "actorid": rng.choice(["busy", *rng.sample(EDGE_CASE_STRINGS[1:], 2)]),
            "actor": rng.choice([None] * 20 + EDGE_CASE_STRINGS),
            "filmid": f"{rng.choice(EDGE_CASE_STRINGS[1:-1])}{i}",
            "film": rng.choice(EDGE_CASE_STRINGS),
            "release_year": rng.choice([None, 2012, 2013, 2016, 2017, 2018]),
            "votes": rng.choice([None, None, 5, 2**31 - 1]),
            "rating": rng.choice([None, None, 5.9, 6.0, 6.1, 7.0, 7.9, 8.0, 8.1]),
        }
        for i in range(150)
    ]


def _arena_matches(rng: random.Random) -> list[dict]:
    midnight = datetime(2016, 1, 1)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        None,
        midnight - microsecond,
        midnight,
        midnight + timedelta(1) - microsecond,
    ]
    return [
        {
            "match_id": f"{i:03}",
            "is_team_game": rng.choice([None, True, False]),
            "playlist_id": rng.choice([None, "", "01"]),
            "completion_date": timestamps[i % len(timestamps)],
        }
        for i in range(20)
    ]


def _match_details(rng: random.Random) -> list[dict]:
    rows = [
        {
            "match_id": rng.choice(
                ["002", "2", *(f"{rng.randrange(n):03}" for n in (25, 9))]
            ),
            "player_gamertag": rng.choice(EDGE_CASE_STRINGS),
            "player_total_kills": rng.choice([None, 0, 3]),
            "player_total_deaths": rng.choice([None, 0, 2]),
        }
        for _ in range(200)
    ]
    return _add_duplicates(rng, rows)
