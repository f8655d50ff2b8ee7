"""Generate small random tables with many ties, boundary values, skewed keys and malformed values.

All data is synthetic, including the corrupted text and malformed messages.
"""

from __future__ import annotations

import json
from random import Random

from tests.builders import as_line, timestamp_at, make_message, make_post, make_user

HOUR, DAY = 3_600, 86_400
NAN, INFINITY = float("nan"), float("inf")

ACCOUNTS = [7] * 8 + [*range(1, 13), 2**60 + 1, -3, None]
WORDS = (
    "brasil brasil brasil BRASIL #Brasil brasileiro governo portal #eleicao @ana fila atendimento "
    "bom Ótimo ótimo ruim ruim péssimo triste feliz não nunca sem que agora ainda casa caso "
    "pessima d'agua ''' ok x1y a&ccedil;&atilde;o &Aacute;gua hist&oacute;ria &amp;lt; &lt; &gt; "
    "&amp;nbsp; <b> </b> 😀 straße https://a.example/x1 HTTP://B.example serviço #a#b"
).split() + ["bom\ndia", "ru​im", '<a href="x">triste</a>', "a b", "tab\tbom", '"\\']
TAGS = [
    "Brasil",
    "brasil",
    "brasil",
    "dados",
    "eleição",
    "eleicao",
    "ÉPOCA",
    "a",
    "b",
    "",
    None,
]
CAMPAIGNS = [
    "Vote já na nossa chapa unida https://a.example/1",
    "VOTE  JA na nossa chapa unida ",
    "RT @user_7: VOTE  JA na nossa chapa unida ",
]
POINTS = [
    [-46.5, -23.5],
    [-47.0, -23.0],
    [-45.1, -22.2],
    [0.0, 0.0],
    [-0.0, 1.0],
    [180.0, 90.0],
    [181.0, 0.5],
    [NAN, 1.0],
    [1.0],
    [None, 2.0],
    [1.0, 2.0, 3.0],
    [],
    None,
]
DELAYS = [0] * 6 + [0.0005, 1, 600, 600.000001, -600, -601, -0.0005, DAY, DAY + 1]
BROKEN_DATES = [None, "", "ontem", "Fri Feb 30 10:15:00 +0000 2024"]
LAST_EDITS = [
    (100, timestamp_at(DAY + 60), "stop", "remove", "triste", None, None, None, None),
    (101, timestamp_at(DAY + 59), "polarity", "put", "governo", 1, 0, 9.0, 9.0),
    (102, timestamp_at(2 * DAY), "stop", "put", "OTIMO", None, None, None, None),
    (103, timestamp_at(2 * DAY), "stop", "put", "fila\nportal", None, None, None, None),
]
OTHER_LINES = [
    None,
    "",
    " ",
    "null",
    "7",
    '[{"id":1,"text":"brasil"}]',
    '{"id":1,"text":"brasil"} tail',
    '{"id":1,"text":"brasil"}{"id":2,"text":"brasil"}',
    '{"id":1,"text":"brasil"},{}',
    "{'id':1,'text':'brasil'}",
    '{"id":1,"text":"brasil","user":{"a":tru,"b":1}}',
    '{"id":"1","text":"brasil"}',
    '{"id":1.0,"text":"brasil"}',
    '{"id":9223372036854775808,"text":"brasil"}',
    '{"id":1,"text":5}',
    '{"id":1,"text":null,"limit":{"track":4}}',
    '{"ID":1,"Text":"brasil"}',
    ' {"text":"",\n"id":-9223372036854775808}\r\n',
    '{"id":3,"text":"brasil","lang":"pt","user":"x","entities":7,"coordinates":[]}',
    '{"id":4,"text":"brasil","user":{"lang":"pt"},"coordinates":{"coordinates":["1.5",2.5]}}',
    '{"id":5,"entities":{"user_mentions":[{"id":"x"},{}],"hashtags":[{"text":"a"}]},"text":"bom"}',
    '{"delete":null,"limit":{"track":-1}}',
    '{"delete":[],"warning":{"percent_full":3000000000}}',
    '{"delete":{},"limit":{"track":900}}',
    '{"delete":{"status":{"id":"x","user_id":9007199254740993}}}',
    '{"delete":{"status":5}}',
    '{"limit":{"track":1.5}}',
    '{"scrub_geo":{"user_id":8,"up_to_status_id":103}}',
    '{"warning":{"code":"FALLING_BEHIND","message":"slow","percent_full":60}}',
    '{"disconnect":{"code":4,"reason":"stall"}}',
    "{}",
]


def generate_edge_case_tables(seed: int, num_posts: int = 500) -> dict[str, list]:
    rng = Random(seed)
    ids = [2**55 + i for i in range(num_posts)]
    posts = _posts(rng, ids)
    return {
        "posts": posts,
        "raw_messages": _generate_raw_messages(rng, posts),
        "notices": _generate_notices(rng, posts),
        "post_labels": _generate_labels(rng, ids),
        "clippings": [
            _generate_clipping(rng, clipping_id) for clipping_id in range(60)
        ],
        "documents": [(document_id, _text(rng)) for document_id in range(40)],
        "lexicon_edits": [_generate_edit(rng, edit_id) for edit_id in range(60)]
        + LAST_EDITS,
        "post_links": _generate_links(rng, ids),
        **_build_lookup_tables(),
    }


def _generate_time_offset(rng: Random) -> int:
    """Return a random offset in seconds, clustered on session gap, hour and day boundaries."""
    day = rng.choice([0, 0, 1, 1, 2, 5, 6]) * DAY
    hour = rng.choice([0, 0, 1, 2, 23]) * HOUR
    return (
        day + hour + rng.choice([0, 0, 1, 59, 60, 600, 601, 1_200, 1_800, 1_801, 3_599])
    )


def _text(rng: Random, longest: int = 9) -> str | None:
    if rng.random() < 0.25:
        return rng.choice([None, "", "  ", "\n", *CAMPAIGNS * 3])
    return " ".join(rng.choices(WORDS, k=rng.randint(1, longest)))


def _generate_post(rng: Random, post_id: int) -> dict:
    author_id = rng.choice(ACCOUNTS)
    posted_offset = _generate_time_offset(rng)
    profile = make_user(
        author_id if rng.random() < 0.9 else rng.choice(ACCOUNTS),
        location=rng.choice([None, None, None, "", "Recife"]),
        lang=rng.choice(["pt"] * 6 + ["PT", "pt-BR", "", None]),
        followers_count=rng.choice([0, 5, 70, 900, -1, 2**31 - 1, 2**31, None]),
        utc_offset=rng.choice([-10_800, 19_800, -200_000, None]),
    )
    row = make_post(
        post_id,
        _text(rng),
        author_id,
        posted_offset,
        posted_offset + rng.choice(DELAYS),
        tags=rng.choices(TAGS, k=rng.randint(0, 4)),
        mentions=rng.choices(ACCOUNTS, k=rng.randint(0, 2)),
        user=profile,
        lang=rng.choice(["pt"] * 5 + ["PT", "en", "", "(none)", None]),
        source=rng.choice(['<a href="x">App</a>', "App", "web", "<b></b>", "(all)"]),
    )
    if rng.random() < 0.5:
        row["coordinates"] = {"type": "Point", "coordinates": rng.choice(POINTS)}
    if rng.random() < 0.05:
        invalid_entities = rng.choice([None, [None]])
        row["entities"][rng.choice(["hashtags", "user_mentions"])] = invalid_entities
    if rng.random() < 0.05:
        row["created_at"] = rng.choice(
            [*BROKEN_DATES, "??? Feb 25 21:00:00 -0300 2024"]
        )
    if rng.random() < 0.1:
        row[rng.choice(["user", "entities", "source", "id_str"])] = None
    return row


def _posts(rng: Random, ids: list[int]) -> list[dict]:
    originals = [_generate_post(rng, post_id) for post_id in ids]
    modified_duplicates = [
        _generate_post(rng, post_id) for post_id in rng.choices(ids[:40], k=80)
    ]
    late_duplicates = [
        {
            **row,
            "received_at": row["received_at"] + (timestamp_at(delay) - timestamp_at(0)),
        }
        for row in rng.sample(originals, 20)
        for delay in rng.sample([1, DAY, DAY + 0.000001, 2 * DAY, 3 * DAY], 2)
    ]
    rows = originals + modified_duplicates + late_duplicates
    deliveries = list({(row["id"], row["received_at"]): row for row in rows}.values())
    with_duplicates = deliveries + rng.choices(deliveries, k=40) + [deliveries[50]] * 30
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_raw_messages(rng: Random, posts: list[dict]) -> list[dict]:
    lines = [line for line in map(as_line, posts) if "NaN" not in line]
    truncated = [line[: rng.randrange(len(line))] for line in lines[:40]]
    wrong_type = [
        line.replace('"friends_count": 20', '"friends_count": "20"')
        for line in lines[:40]
    ]
    int_overflow = [
        line.replace('"friends_count": 20', f'"listed_count": {2**31}')
        for line in lines[:40]
    ]
    limit_notices = [
        json.dumps({"limit": {"track": rng.randrange(500)}}) for _ in range(30)
    ]
    payloads = (
        lines + truncated + wrong_type + int_overflow + limit_notices + OTHER_LINES
    )
    message_ids = rng.sample(range(len(payloads)), len(payloads))
    return [
        {
            **make_message(msg_id, payload, _generate_time_offset(rng)),
            "connection_id": msg_id % 3,
        }
        for msg_id, payload in zip(message_ids, payloads, strict=True)
    ]


def _generate_notices(rng: Random, posts: list[dict]) -> list[tuple]:
    delays = [0, 5, DAY, DAY + 0.000001, -600, -600.000001, 3 * DAY]
    return [
        (
            notice_id,
            row["received_at"] + (timestamp_at(rng.choice(delays)) - timestamp_at(0)),
            rng.choice(["delete"] * 12 + ["scrub_geo", "other"]),
            rng.choice([row["user_id"], None]),
            rng.choice([row["id"]] * 8 + [1, None]),
        )
        for notice_id, row in enumerate(rng.choices(posts, k=150))
    ]


def _generate_labels(rng: Random, ids: list[int]) -> list[tuple]:
    labels = ["positive", "neutral", "negative", "Positive", "unsure", None]
    return [
        (rng.choice([*ids, 1]), rng.choice("abc"), rng.choice(labels)) for _ in ids * 2
    ]


def _generate_links(rng: Random, ids: list[int]) -> list[tuple]:
    """Generate a long reply chain, plus links to a hot key, random posts and missing posts."""
    reply_chain = [(post_id, post_id - 1, "reply") for post_id in ids[:70]]
    link_types = ["reply"] * 6 + ["REPLY", "repost", None]
    return reply_chain + [
        (
            n,
            rng.choice([ids[5], rng.choice(ids), n - 1, n, 1, None]),
            rng.choice(link_types),
        )
        for n in [*ids[70:], 2**56]
    ]


def _generate_clipping(rng: Random, clipping_id: int) -> tuple:
    published_at = rng.choice(
        [timestamp_at(_generate_time_offset(rng))] * 8 + [timestamp_at(-9 * DAY), None]
    )
    outlet = rng.choice(["Folha", "folha", "", None])
    return clipping_id, outlet, published_at, _text(rng), _text(rng, longest=60)


def _generate_edit(rng: Random, edit_id: int) -> tuple:
    return (
        edit_id,
        timestamp_at(_generate_time_offset(rng)),
        rng.choice(["polarity", "polarity", "affect", "stop", "stop", "other", None]),
        rng.choice(["put", "put", "put", "remove", "remove", "PUT", None]),
        rng.choice(
            ["bom", "ruim", "casa", "CASA", "que", "agora", "AGORA", "feliz", "", None]
        ),
        rng.choice([0, 1, None]),
        rng.choice([0, 1, None]),
        rng.choice([2.0, 8.0, None]),
        rng.choice([3.0, 5.0, None]),
    )


def _build_lookup_tables() -> dict[str, list]:
    return {
        "stop_words": [
            (word,) for word in ("que", "que", "AGORA", "ainda ", "nao", "", "triste")
        ],
        "polarity_lexicon": [
            ("bom", 0, 1),
            ("bom", 0, 1),
            ("otimo", None, 1),
            ("ruim", 1, 0),
            ("péssimo", 1, 0),
            ("triste", 1, 0),
            ("feliz", 0, 1),
            ("feliz", 1, 0),
            ("sem", 1, None),
            ("caso", None, None),
            ("ok", 0, 1),
            ("casa\n", 0, 1),
            ("", 1, 0),
            (None, 0, 1),
        ],
        "affect_lexicon": [
            ("bom", 7.5, 4.0),
            ("bom", 2.5, 6.0),
            ("ruim", NAN, 7.0),
            ("ruim", 2.0, INFINITY),
            ("feliz", 8.0, None),
            ("governo", 4.0, 3.0),
            ("otimo", 9.0, 1.0),
            ("que", 1.0, 1.0),
            ("Portal", 5.0, 5.0),
            (None, None, None),
        ],
        "term_lines": [
            (
                2,
                "mento,???,Governo,governo,governo,@ana,serviço,ruim ruim,#b,#brasil bom",
            ),
            (1, "brasil, portal,#eleicao,,fila atendi"),
        ],
        "subscriptions": [
            (1, "desk", ["brasil", "BRASIL", "atendimento fila"], [7, 7], None),
            (2, "desk", None, None, None),
            (3, "a/b=c", [], [], ["pt", None]),
            (4, "", [None, "???"], [2**60 + 1, -3], []),
            (5, "7", [None], None, None),
            (6, "desk", ["#eleicao"], [None], ["PT", ""]),
            (7, "desk", None, [1], [None]),
        ],
    }
