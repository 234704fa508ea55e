"""Small input tables in which nearly every row covers an edge case.

All data is synthetic, including the intentionally malformed text.
"""

import random

from tests.builders import (
    MAILBOX,
    make_redirect_check,
    encode_base64url,
    make_feed_rows,
    make_http_hop,
    make_landing_rows,
    make_message,
    minutes_after_start,
    to_wire_json,
    make_listing_page,
    make_mime_part,
    make_formatted_mail,
    make_verdict,
)

OTHER_MAILBOX = "cy@corp.example"
DROPPED_MAILBOX = "gone@corp.example"

SENDERS = [
    '"Lee, Ann" <Ann@Example.COM>',
    "<ann@bad.example>",
    " ann@BAD.example.\xa0",
    "Daemon <postmaster>",
    "A <b> <c@shop.example>",
    "A <b@c@shop.example>",
    "a@b <\x1c c>d@shop.example\u2003> tail",
    "\x1f just a name\t",
    "=?UTF-8?B?w5xtaXQ=?= <ümit@bücher.example",
    "<@>",
    "",
    None,
]

BODIES = [
    "http://a.shop.co.example/x,y http://a.shop.co.example/x HTTP://UPPER.example/ WWW.Bad.example",
    "xwww.bad.example/a www. http:// https://bad.example./p?a=1&amp;amp;b=2).",
    "https://bit.ly/a https://bit.ly/b\xa0https://bit.ly/failed https://bit.ly/new "
    "https://bit.ly/a",
    "https://support.com/x https://long.example/r https://bit.ly/loop https://t.co.bad.example/x",
    "https://user:pw@host@Deep.M.Bad.example:8443/ http://[2001:DB8::1]:80/ http://a[1]b@x.example",
    "http://192.0.2.9/ http://192.0.2.9./ http://999.1.1.1 http://co.example http://host.invalid",
    "http://a.b.wild.test http://www.wild.test http://wild.test http://x.wild.test "
    "http://a..example",
    "http://q.mid.z.star.test http://site.pages.example http://.../ http://:80/ http:///x",
    "[https://shop.example] https://bad.example/ok",
    "https://bit.ly/unreadable https://bad.example/beside",
    "http://a.example\x1chttp://b.example\u2028http://c.example\u200bd http://Bücher.example/ü",
    '<A class="x" HREF=" https://bad.example/x">\n https://shop.example </A>' * 2
    + '<a data-href="http://a.example" href="http://b.example">http://a.example</a>'
    + '<a href="http://a.example">www.b.example</a>'
    + '<a href="http://a.example"><b>http://c.test</b></a>'
    + "<a name=x>http://d.example</a>"
    + '<a href="http://same.example/a">HTTP://SAME.example/b</a>',
]

RAW_CONTENTS = [
    None,
    "",
    "  ",
    "ping",
    "null",
    "42",
    '"text"',
    "[]",
    '[{"id": "in-array"}]',
    "{}",
    '{"ID": "wrong-case"}',
    '{"id": null}',
    '{"id": "cut", "name": "Bo',
    '{"id": "cut", "list_urls": "text", "name": "Bob"',
    '{"id": "trailing"} and more',
    '{"id": "one"}{"id": "two"}',
    '{"id": "one"},{"id": "two"}',
    '{"id": "closed"}]}',
    "{'id': 'single quotes'}",
    '{"id": "bad-token", "list_urls": [tru], "name": "Bob"}',
    '{"id": "bad-escape", "extra": "\\q"}',
    '{"id": "first", "id": "last"}',
    '{"id": "unset", "id": null}',
    '{"id": "relisted", "list_urls": ["a"], "list_urls": 5}',
    '{"id": "relisted-2", "list_urls": 5, "list_urls": ["a"]}',
    ' {"id": 7, "name": {"b": [1, null], "a": true}, "username": 1.5, "urls": ["x", 2]}\n',
    '{"id": "", "list_urls": [1, null, [2, "x"], {"k": "v"}], "list_url_domains": "[\\"h\\"]"}',
    '{"id": "nested", "list_urls": {"id": "inner"}, "list_url_domains": [], "name": "after"}',
    '{"id": "no-mailbox", "list_url_domains": ["bad.example", null, "", "NEW.example."]}',
]


def build_tables() -> dict[str, list[dict]]:
    messages = _build_messages()
    rules = [
        "example",
        "co.example",
        "test",
        "*.wild.test",
        "!www.wild.test",
        "mid.*.star.test",
    ]
    return {
        "mailboxes": [
            {"source_mail": name} for name in (MAILBOX, MAILBOX, OTHER_MAILBOX, "idle")
        ],
        "mail_messages": messages,
        "listing_pages": _build_listing_pages(
            [row["id"] for row in messages if row["id"] != "unlisted"]
        ),
        "redirects": _build_redirect_checks(),
        "http_hops": _build_http_hops(),
        "suffix_rules": [{"rule": rule, "is_private": False} for rule in rules]
        + [{"rule": "pages.example", "is_private": True}],
        "landing_records": _build_landing_rows(),
        "formatted_mail": _build_formatted_mail() + _build_background_mail(),
        "threat_feed": _build_feed_rows(),
        "sent_alerts": _build_sent_alerts(),
        "mail_verdicts": _build_verdicts(),
    }


def _build_messages() -> list[dict]:
    phishing_url = "https://bad.example/login"
    nested_part = make_mime_part(
        "multipart/mixed",
        None,
        make_mime_part(
            "x", None, make_mime_part("TEXT/HTML", encode_base64url(phishing_url)), None
        ),
    )
    two_from_headers = [
        ("From", "B <b@x.example>"),
        None,
        ("From", "A <a@bad.example>"),
    ]
    reply_headers = [
        ("from", None),
        ("FROM", "a@x.example"),
        ("reply-to", "<b@m.x.example>"),
    ]
    split_url_parts = [
        make_mime_part("text/plain", encode_base64url("http://a.example")),
        make_mime_part("text/html", encode_base64url("/b c")),
    ]
    dates = [
        None,
        "",
        "soon",
        "-5",
        "1.5",
        "12\n",
        "0",
        "9" * 14,
        "1" * 15,
        "1710018000999",
    ]
    return [
        *(
            make_message(f"sender-{n}", phishing_url * (n % 2), sender)
            for n, sender in enumerate(SENDERS)
        ),
        *(make_message(f"body-{n}", body) for n, body in enumerate(BODIES)),
        *(
            make_message(f"date-{n}", "https://bit.ly/a", internal_date=d)
            for n, d in enumerate(dates)
        ),
        *(
            make_message(f"data-{n}", data=data)
            for n, data in enumerate(
                ["", "=", "YQ", "YQ=====", "Y", "YQ==Yg==", "YQ\n", "a+b/"]
            )
        ),
        *[make_message("copied", "https://bit.ly/a " + phishing_url)] * 40,
        *[make_message("copied-fault", phishing_url, None)] * 3,
        make_message(
            "copied", phishing_url, "Al <al@x.example>", source_mail=OTHER_MAILBOX
        ),
        make_message("dropped", phishing_url, source_mail=DROPPED_MAILBOX),
        make_message("unlisted", phishing_url),
        make_message("sent", phishing_url, label_ids=["SENT", None]),
        make_message("unlabelled", phishing_url, label_ids=None),
        make_message("no-payload", payload=None),
        make_message(
            "no-headers", payload={"headers": None, "body": None, "parts": None}
        ),
        make_message("two-senders", phishing_url, headers=two_from_headers),
        make_message("equal-senders", headers=[("From", "A <a@x.example>")] * 2),
        make_message("replies", phishing_url, headers=reply_headers),
        make_message(
            "latin-1", data=encode_base64url(b"caf\xe9 " + phishing_url.encode())
        ),
        make_message("empty-parts", phishing_url, parts=[]),
        make_message(
            "nested",
            parts=[
                nested_part,
                None,
                make_mime_part("application/pdf", encode_base64url("http://pdf.test")),
            ],
        ),
        make_message(
            "fused",
            parts=[
                *split_url_parts,
                make_mime_part("text/plain", None),
                make_mime_part(None, "YQ"),
            ],
        ),
        make_message(
            "split-letter",
            parts=[
                make_mime_part("text/plain", "ww"),
                make_mime_part("text/plain", "qQ"),
            ],
        ),
        make_message(
            "two-faults",
            parts=[
                make_mime_part("text/plain", "6Q"),
                make_mime_part("text/html", "Y"),
                *split_url_parts,
            ],
        ),
    ]


def _build_listing_pages(ids: list[str]) -> list[dict]:
    return [
        *[make_listing_page(0, 1, ids[:30], "next")] * 5,
        make_listing_page(
            0, 2, [*ids[25:], "never-fetched", None], "", result_size_estimate=None
        ),
        make_listing_page(1, 1, ids[:3], "broke-off"),
        make_listing_page(2, 1, ids[:2], "next"),
        make_listing_page(2, 3, ids[2:4]),
        make_listing_page(3, 1, None),
        make_listing_page(4, 1, ["never-fetched", *ids[:5]]),
        make_listing_page(5, 1, ids[3:8]),
        make_listing_page(6, 0, ids[:1], "next"),
        make_listing_page(6, 2, []),
        make_listing_page(0, 1, ["copied", "body-1"], source_mail=OTHER_MAILBOX),
        make_listing_page(
            0,
            1,
            ["dropped"],
            source_mail=DROPPED_MAILBOX,
            messages=[None, {"id": "dropped"}],
        ),
    ]


def _build_redirect_checks() -> list[dict]:
    redirect_targets = ["https://shop.example/", "https://M.BAD.example./x", None]
    return [
        *(
            make_redirect_check(
                "https://bit.ly/a", redirect_targets[n * n % 7 % 3], n - 20
            )
            for n in range(30)
        ),
        *[make_redirect_check("https://bit.ly/b", "https://M.BAD.example./x", 5)] * 2,
        make_redirect_check("https://bit.ly/failed", "https://bad.example/", 0),
        make_redirect_check("https://bit.ly/failed", None, 1),
        make_redirect_check("https://long.example/r", "www.bad.example/far"),
        make_redirect_check("https://bit.ly/unreadable", "http://[bad.example/"),
        make_redirect_check("https://t.co.bad.example/x", "https://bad.example/1", -1),
        make_redirect_check("https://t.co.bad.example/x", "https://bit.ly/a"),
    ]


def _build_http_hops() -> list[dict]:
    return [
        *(make_http_hop(f"long/{n}", 301, f"long/{n + 1}") for n in range(35)),
        make_http_hop("long/35", 404),
        *(make_http_hop(f"broken/{n}", 308, f"broken/{n + 1}") for n in range(33)),
        *(make_http_hop(f"funnel/{n}", 302, "long/30") for n in range(40)),
        make_http_hop("https://bit.ly/new", 303, "funnel/0"),
        make_http_hop("https://bit.ly/loop", 307, "https://bit.ly/loop"),
        make_http_hop("https://support.com/x", 200, "long/0"),
        make_http_hop("no-location", 302, ""),
        make_http_hop("silent", None, "long/35"),
        make_http_hop("to-silent", 301, "silent"),
    ]


def _build_formatted_mail() -> list[dict]:
    ip_addresses = (
        "192.0.2.9 192.0.2.009 192.0.2.9. 192.0.2.256 10.0.0.1 192.0.2.0/24".split()
    )
    page_urls = [
        " HTTP://Pages.Example/Lure/?x#y\xa0",
        "pages.example/lure",
        "ftp://pages.example/Lure",
    ]
    invalid_timestamps = [
        None,
        "",
        "2024-02-30 10:00:00",
        "2024-3-10 02:30:00",
        "2024-03-10 24:00:00",
    ]
    return [
        *[make_formatted_mail("copied", "m.bad.example", "shop.example")] * 60,
        make_formatted_mail("copied", "bad.example", source_mail=OTHER_MAILBOX),
        make_formatted_mail(
            "twins", "bad.example", "a.example", sender="eve@BAD.example."
        ),
        make_formatted_mail(
            "twins", "a.example", "b.example", sender="eve@BAD.example."
        ),
        make_formatted_mail(
            "twins", sender="Mal@x.example", email_received_on="2024-03-01 23:59:59"
        ),
        make_formatted_mail(
            "dropped", "evil.test", sender="mal@X.example", source_mail=DROPPED_MAILBOX
        ),
        make_formatted_mail(
            "near-miss",
            "notbad.example",
            "bad.example.other",
            "M.Bad.Example..",
            "",
            ".",
        ),
        make_formatted_mail("addresses", *ip_addresses),
        make_formatted_mail(
            "pages",
            list_urls=[*page_urls, None, "http://", "www.x.example", "http://[x/"],
        ),
        *(
            make_formatted_mail(f"time-{n}", "evil.test", email_received_on=t)
            for n, t in enumerate(invalid_timestamps)
        ),
        make_formatted_mail("time-1", "evil.test", sender=""),
        make_formatted_mail(
            "null-lists", list_urls=None, list_url_domains=None, list_base_domains=None
        ),
        make_formatted_mail(
            "null-items",
            "a.example",
            list_urls=[None, None],
            list_base_domains=["", None],
        ),
        make_formatted_mail(
            "null-texts",
            "evil.test",
            name=None,
            email_address=None,
            domain_name=None,
            urls=None,
        ),
        make_formatted_mail(
            "digest",
            *(f"h{n}.site{n}.example" for n in range(22)),
            "a.example",
            "b.example",
        ),
        make_formatted_mail(
            "poser",
            "id.Bänker.example.x.test.",
            "bänker.example.bänker.example",
            "a.test.b",
        ),
        *(
            make_formatted_mail(f"brand-{n}", "bänker.example", name='"The Bank"\t')
            for n in range(10)
        ),
        *(
            make_formatted_mail(
                f"typo-{n}",
                f"{name}.example",
                name="THE BANK",
                sender=f"x@{name}.example",
            )
            for n, name in enumerate(
                ["banker", "Bännker", "bänkre", "bänke", "xbänker", "bänke😀"]
            )
        ),
    ]


def _build_background_mail() -> list[dict]:
    """Build ordinary emails with few senders and hosts, so host sets overlap and form chains."""
    rng = random.Random(7)
    hosts = [f"www.site{n}.example" for n in range(7)]
    random_mail = [
        make_formatted_mail(
            f"crowd-{n}",
            *rng.sample(hosts, rng.randint(1, 4)),
            sender=f"s{n % 25}@crowd.example",
            source_mail=rng.choice([MAILBOX, OTHER_MAILBOX]),
            email_received_on=str(minutes_after_start(rng.randint(-9, 9) * 1440)),
        )
        for n in range(50)
    ]
    host_chain = ["evil.test", *(f"link{n}.example" for n in range(4))]
    edges = enumerate(zip(host_chain, host_chain[1:]))
    return random_mail + [
        make_formatted_mail(f"chain-{n}", *pair, sender=f"c{n}@x.example")
        for n, pair in edges
    ]


def _build_landing_rows() -> list[dict]:
    def make_mail_at(mail_id: str, minute: float, mailbox: str) -> dict:
        received_on = str(minutes_after_start(minute))
        return make_formatted_mail(
            mail_id, "news.example", email_received_on=received_on, source_mail=mailbox
        )

    benign_mail = make_formatted_mail("flips", "shop.example")
    phishing_mail = make_formatted_mail("flips", "bad.example", "BAD.example.")
    return make_landing_rows(
        make_mail_at("burst-0", 0, MAILBOX),
        make_mail_at("burst-1", -1, OTHER_MAILBOX),
        make_mail_at("burst-2", 60, OTHER_MAILBOX),
        make_mail_at("burst-3", 61, MAILBOX),
        make_formatted_mail("copied", "fresh.example"),
        make_formatted_mail("unlinked", "a.example", "evil.test"),
        *(phishing_mail if n * n % 11 > 3 else benign_mail for n in range(45)),
        *RAW_CONTENTS,
        to_wire_json(dict(reversed(benign_mail.items())) | {"extra": {"id": 1}}),
        make_formatted_mail("brand-0", "bänker.example", name='"The Bank"\t'),
        make_formatted_mail(
            "twins", "evil.test", email_received_on="soon", source_mail=OTHER_MAILBOX
        ),
        make_formatted_mail("null-lists"),
        make_formatted_mail("unlinked"),
        make_formatted_mail("alerted", "evil.test"),
        make_mail_at("bridge", 30, MAILBOX),
        make_mail_at("apart", 91 + 1 / 60, OTHER_MAILBOX),
        first_seq=-3,
    )


def _build_feed_rows() -> list[dict]:
    entries = make_feed_rows(
        ("hostname", "m.bad.example"),
        *[("domain", "\xa0BAD.example..\t")] * 9,
        ("url", "hxxp://user@a@Evil.test:8080/x@y"),
        ("url", "evil.test?q"),
        ("url", "https://pages.example/Lure//"),
        ("url", "http:///nothing"),
        ("domain", None),
        ("domain", " . "),
        ("domain", "co.example"),
        ("domain", "invalid"),
        ("domain", "*.wild.test"),
        ("domain", "bad[.]example"),
        ("domain", "a..example"),
        ("domain", ".example"),
        ("domain", "BÜCHER.example"),
        ("domain", "x.co.example"),
        ("Domain", "shop.example"),
        ("domain|ip", "shop.example|192.0.2.9"),
        ("email-src", " MAL@x.example"),
        ("ip-dst", "192.0.2.9\n"),
        ("ip-dst", "192.0.2.15/29"),
        ("ip-dst", "0.0.0.0/0"),
        ("ip-dst", "192.0.2.0/33"),
        ("ip-dst", "1.2.3"),
        ("ip-dst", None),
    )
    return entries + entries[:3]


def _build_sent_alerts() -> list[dict]:
    sent_minutes_by_id = {
        "copied": [0, 0],
        "time-0": [1, 2],
        "alerted": [0],
        "digest": [0],
    }
    rows = [
        {"id": mail_id, "source_mail": MAILBOX, "sent_at": minutes_after_start(minute)}
        for mail_id, minutes in sent_minutes_by_id.items()
        for minute in minutes
    ]
    return [
        *rows,
        {
            "id": "twins",
            "source_mail": DROPPED_MAILBOX,
            "sent_at": minutes_after_start(0),
        },
    ]


def _build_verdicts() -> list[dict]:
    return [
        make_verdict("copied", True),
        make_verdict("copied", False),
        make_verdict("twins", True, -9000),
        make_verdict("twins", False, -8000),
        make_verdict("twins", None, 1),
        make_verdict("digest", True, -9000),
        make_verdict("null-texts", False, -9000),
        make_verdict("near-miss", False),
        make_verdict("pages", None),
        make_verdict("body-1", True),
        make_verdict("no-payload", False),
        make_verdict("unknown", True),
    ]
