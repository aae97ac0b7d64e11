"""A small dataset of edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.support import certificates as der
from tests.support.tables import EPOCH, START, START_SECOND, make_message

DAY = 86_400
# 2025-03-09 02:30, which falls in New York's daylight saving time gap.
SKIPPED_SECOND = 6 * DAY + 9_000

BRANDS = [
    (
        "Zorvane",
        "zorvane",
        ["zorvane.test", "pay.zorvane.test", None, ""],
        ["zorvane", "z0r-vane", "zv_n"],
    ),
    (
        "Zorvane Prêt",
        "zorvanepret",
        ["zorvane.test", "z_p%.test"],
        ["zorvane-pret", None, "-", "ZORV"],
    ),
    ("Zorvane Twin", "zorvane", ["Twin.test"], []),
    ("L'Ornik", "ornikbank", None, ["ornikbank", "a.b+c(d"]),
    ("Qx", "qx", ["qx.co.test"], None),
    ("Pay4U", "pay4umber", [], ["payforumber"]),
]
BRANDS_REVISED = [
    ("Zorvane", "zorvan", ["host.test"], ["zorvan"]),
    *BRANDS[3:],
    ("Plimsol", "plimsol", [], ["plimsol"]),
]

NAMES = [
    *[
        None,
        "",
        "*",
        "*.",
        ".",
        "..",
        "nodot",
        "zorvane-login",
        "a.b.",
        "a..b",
        ".a.b",
        "*.*.A.b",
        "*a.b",
    ],
    *[
        "zorvane.test",
        "login.zorvane.test",
        "login.pay.zorvane.test",
        "login.zorvane.test.",
    ],
    *["myzorvane.test", "ornikbank-login.zorvane.test", "zorvane-login.twin.test"],
    *[
        "zorvane-login.z_p%.test",
        "zorvane-login.zxpy.test",
        "login.zorvane.test.evil.test",
    ],
    *[
        "ZORVANE-Login.test",
        "*.zorvane-login.test",
        "zorvane-login.test",
        " zorvane-login.test ",
    ],
    *[
        "z0rvane.test",
        "login.z0rvane.test",
        "zorvanx.test",
        "zorvanxx.test",
        "auth.zorvxnx.test",
    ],
    *[
        "zorvané.test",
        "ZORVANÉ.TEST",
        "zorvan😀.test",
        "zorvan￮.test",
        "zorvnae.test",
        "zor_vane.test",
    ],
    *[
        "zor-vane.example",
        "zorvanepret.example",
        "zorvanes.test",
        "zorvanest.test",
        "zorvanxabc.test",
    ],
    *[
        "ornikbank.example",
        "login.omikbank.test",
        "pay4umber-login.test",
        "login.qx.test",
        "login.q.test",
    ],
    *[
        "login..test",
        "login",
        "xa.b+c(d.test",
        "plimsol-secure.test",
        "zorvane-" + "x" * 240 + ".auth.test",
    ],
    *[
        f"zorvane-{word}{n}.host.test"
        for word in ("wallet", "login", "orva")
        for n in range(4)
    ],
    *["wallet.shop.test", "shop.wallet", "cdn.host.test", "www.plain.test"],
]


def awkward_tables() -> dict[str, list]:
    rng = random.Random(7)
    messages = _build_messages(rng)
    return {
        "brands": BRANDS,
        "brands_revised": BRANDS_REVISED,
        "cert_messages": messages + _build_issuer_history(),
        "landing_lines": _build_landing_lines(rng, messages),
        "verdicts": _build_verdicts(rng),
        **_build_log_tables(rng),
        **_build_role_tables(),
    }


def _build_messages(rng: random.Random) -> list[dict]:
    edge_case_times = [
        None,
        float("nan"),
        float("inf"),
        START_SECOND * 1000.0,
        -0.5,
        253_402_300_799.5,
    ]
    offsets = [
        0,
        1_800,
        3_601,
        SKIPPED_SECOND,
        SKIPPED_SECOND + DAY,
        21 * DAY - 1,
        21 * DAY,
        25 * DAY,
    ]
    rows = []
    for _ in range(400):
        offset = rng.choice(offsets)
        seen = (
            START_SECOND
            + offset
            + rng.choice([0, 0.499, 0.5, -3_600, -3_601, -30 * DAY])
        )
        valid_from = START_SECOND + rng.randrange(6) * 4 * DAY
        rows.append(
            make_message(
                rng.choice(
                    [None, "", "AB", "a" * 64 + "\n", *[f"{n:064x}" for n in range(90)]]
                ),
                *rng.choices(NAMES, k=rng.choice([0, 1, 1, 1, 2])),
                second=offset,
                seen=rng.choice([seen] * 24 + edge_case_times),
                issuer=rng.choice([None, "", "Test CA", "Test CA ", "Autorité"]),
                log_name=rng.choice(
                    [None, "", "log one", "log two", "Log é", "log three"]
                ),
                not_before=rng.choice([valid_from] * 8 + [None, 2**62]),
                not_after=rng.choice(
                    [
                        valid_from + 4 * DAY - 1,
                        valid_from + 4 * DAY - 2,
                        valid_from,
                        valid_from - 1,
                        None,
                    ]
                ),
            )
        )
    domain_chain = [f"zorvane-secure-{n * 7 % 25:02}.test" for n in range(25)]
    rows += [
        make_message(f"link{n}", *pair, second=n * 1_801)
        for n, pair in enumerate(zip(domain_chain, domain_chain[1:]))
    ]
    rows += [
        make_message(
            f"hosted{n}", "edge.host.test", f"zorvane-auth{n}.test", second=n * 4_320
        )
        for n in range(21)
    ]
    domain_pool = [f"site{n}.test" for n in range(20)] + domain_chain[:2]
    for i, (start, end) in enumerate(
        [(0, 10), (0, 10), (0, 7), (0, 8), (1, 10), (1, 11), (0, 14), (0, 20), (6, 22)]
    ):
        rows.append(make_message(f"many{i}", *domain_pool[start:end]))
    rows += [
        make_message(
            "ends",
            "zorvane-confirm.test",
            not_before=-62_135_596_800,
            not_after=253_402_300_799,
        ),
        make_message("lost", "pay4umber-support.test"),
        make_message(None, "pay4umber-support.test"),
        make_message("unlisted", all_domains=None),
    ]
    return rows + rows[::9]


def _build_issuer_history() -> list[dict]:
    """Build a minimal baseline for one issuer, plus a new issuer's first-week boundary cases."""
    baseline = [make_message(f"usual{n}", "qx.co.test", second=n) for n in range(10)]
    return baseline + [
        make_message(f"new{offset}", "www.qx.co.test", second=offset, issuer="Other CA")
        for offset in (DAY, 8 * DAY - 1, 8 * DAY)
    ]


def _build_landing_lines(rng: random.Random, messages: list[dict]) -> list[tuple]:
    def to_json_line(row: dict) -> str:
        leaf_cert = {
            key: row[key]
            for key in ("all_domains", "sha256", "not_before", "not_after")
        }
        data = {
            "leaf_cert": {**leaf_cert, "issuer": {"O": row["issuer"]}},
            "seen": (
                row["seen"]
                if row["seen"] is not None and abs(row["seen"]) < 1e99
                else "soon"
            ),
            "source": {"name": row["log_name"]},
        }
        return json.dumps({"message_type": "certificate_update", "data": data})

    template = (
        '{"data":{"seen":%s,"leaf_cert":{"sha256":%s,"issuer":%s,"all_domains":%s}}}'
    )
    lines = [to_json_line(row) for row in messages[::2]] + [
        *[
            "",
            " \t",
            "null",
            "[]",
            " 17 ",
            '"text"',
            "<html>",
            '{"data":',
            "{} {}",
            "1,2",
            "{}]",
        ],
        template
        % (
            "1.7411E9",
            "12",
            '{"o":"lower case"}',
            '["zorvane-login.test",7,null,["x.y"],{}]',
        ),
        template % ('"1741100000"', '"\\u0041b"', '"flat"', '"zorvane-login.test"'),
        template % ("true", "null", '{"O":false}', "[null]"),
        '{"Data":{"leaf_cert":{"all_domains":["zorvane-login.test"]}},"message_type":5}',
    ]
    base_time = EPOCH + timedelta(seconds=START_SECOND + SKIPPED_SECOND)
    file_delays = {
        "b.jsonl.gz": 0,
        "a.jsonl.gz": 0,
        "late 100%+é.jsonl.gz": 59.999,
        "d.jsonl.gz": 60,
        "e.jsonl.gz": DAY,
    }
    rows = [
        ("junk.jsonl.gz", 1, "oops", base_time),
        ("blank.jsonl.gz", 1, "", base_time),
    ]
    for file_name, delay in file_delays.items():
        for line_number, line in enumerate(rng.sample(lines, 150), start=1):
            rows.append(
                (file_name, line_number, line, base_time + timedelta(seconds=delay))
            )
    return rng.sample(rows, len(rows))


def _build_verdicts(rng: random.Random) -> list[tuple]:
    domains = [name for name in NAMES if name is not None] + ["unseen.test"]
    hour_offsets = [-1, 0, 48, 48.001, 0.0001, 150, 21 * 24, 600]
    verdicts = ["phishing", "phishing", "benign", "benign", "Phishing", "unsure", None]
    rows = [
        (
            verdict_id,
            rng.choice(domains),
            rng.choice(verdicts),
            START + timedelta(hours=rng.choice(hour_offsets)),
        )
        for verdict_id in range(150)
    ]
    return rows + [
        (n, f"ZORVANE-SECURE-{n - 200:02}.test", "phishing", START) for n in (200, 203)
    ]


def _build_log_tables(rng: random.Random) -> dict[str, list]:
    long_url, gapped_url, new_url, no_size_url, ahead_url, down_url = (
        f"https://logs.test/{name}/"
        for name in ("long", "gapped", "fresh", "sizeless", "ahead", "down")
    )

    def make_log(url, description="Test Argon", state={"usable": {}}):
        return {"description": description, "url": url, "state": state}

    operators = [
        {
            "logs": [
                make_log(no_size_url),
                make_log(long_url + "/", "CLOAK"),
                7,
                make_log(down_url),
                make_log(long_url, "Twice Xenon"),
            ]
        },
        {"name": "no logs"},
        {
            "logs": [
                make_log(gapped_url[:-1], state={"usable": None}),
                make_log(new_url),
                make_log(5),
                make_log(ahead_url, 7),
            ]
        },
        {
            "logs": [
                make_log(ahead_url, state=s)
                for s in ("usable", ["usable"], {"Usable": {}}, None)
            ]
        },
        {"Logs": [make_log(ahead_url)], "logs": [make_log(ahead_url, "Small log")]},
    ]
    log_lists = [
        {"operators": [{"logs": [make_log(ahead_url)]}]},
        {"operators": operators},
        {"operators": []},
    ]
    payloads = [json.dumps(log_list, indent=1) for log_list in log_lists] + [
        json.dumps(log_lists[0])[:-1]
    ]

    hosts = [name for name in NAMES if name and name.isascii()]
    issuers = [
        der.name(
            der.der_attribute(der.ORGANISATION, "Autorité", der.BMP),
            der.der_attribute(der.ORGANISATION, "B"),
        ),
        der.name(
            der.der_attribute(der.COUNTRY, "ZZ", der.PRINTABLE),
            der.der_attribute(der.CN, "Root, Inc."),
        ),
    ]
    certs = [
        der.build_certificate(
            *rng.choices(hosts, k=rng.randrange(4)),
            serial=bytes([0, 128 + i // 2]),
            issuer=issuers[i // 30],
            subject=der.name(
                *[der.der_attribute(der.CN, cn) for cn in rng.sample(NAMES[1:], i % 3)]
            ),
        )
        for i in range(60)
    ]
    certs += [certs[0][:-1], certs[1] + b"\0", b"", b"junk"]

    def generate_entries(url, indexes):
        for index in indexes:
            ts_ms = rng.choice(
                [START_SECOND * 1000 + 500 * rng.randrange(9)] * 20 + [2**63, 2**62]
            )
            row = der.make_log_entry(
                url, index, rng.choice(certs), rng.choice([0, 0, 1, 258]), ts_ms
            )
            leaf_input = row["leaf_input"]
            corrupted = [
                None,
                leaf_input[:-1],
                leaf_input[:12],
                f"{leaf_input[:30]}\n!{leaf_input[30:]}",
            ]
            yield {**row, "leaf_input": rng.choice([leaf_input] * 20 + corrupted)}

    rows = [
        *generate_entries(long_url, range(2**33 - 3, 2**33 + 5_040)),
        *generate_entries(gapped_url, [*range(20), *range(21, 30), 70_000]),
        *generate_entries(new_url, range(79_990, 80_040)),
        *generate_entries(ahead_url, range(12)),
    ]
    return {
        "log_lists": [
            (datetime(2025, 3, 3 + day), payload)
            for day, payload in enumerate(payloads)
        ],
        "log_entries": rows + rows[::50],
        "log_cursors": [
            (long_url, 2**33),
            (ahead_url, 50),
            (down_url, 4),
            ("https://unknown.test/", 1),
        ],
        "log_heads": [
            *[
                (long_url, True, 2**33 + 5_030),
                (long_url, True, 9),
                (long_url, False, 2**40),
                (long_url, True, None),
            ],
            *[
                (gapped_url, True, 30),
                (gapped_url, True, 30),
                (new_url, True, 100_000),
                (ahead_url, True, 10),
            ],
            *[(no_size_url, True, None), (down_url, False, 99)],
        ],
    }


def _build_role_tables() -> dict[str, list]:
    role_chain = ["analyst", *[f"team{n * 5 % 19:02}" for n in range(19)]]
    edges = [
        *zip(role_chain[1:], role_chain),
        *[
            ("admin", role_chain[-1]),
            ("engineer", "loop"),
            ("loop", "engineer"),
            ("analyst", "partner"),
        ],
        *[
            ("self", "self"),
            (role_chain[9], role_chain[2]),
            (role_chain[2], role_chain[9]),
            ("analyst", "partner"),
        ],
    ]
    grantees = ["analyst", "analyst", "partner", "loop", "self", "alone", role_chain[5]]
    return {
        "role_edges": edges,
        "role_grants": [(role, f"table of {role}", "SELECT") for role in grantees],
    }
