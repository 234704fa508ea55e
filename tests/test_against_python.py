"""Check the column functions against Python's standard library on random synthetic text."""

import base64
import ipaddress
import random
import sys
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from mailscope.functions import addresses, mime, text, times, urls
from tests.support import evaluate_column_function


def generate_random_strings(fragments, max_fragments, count=5_000):
    rng = random.Random(11)
    return {
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    }


def call_or_none(func, value):
    try:
        return func(value)
    except ValueError:
        return None


def test_whitespace_matches_str_isspace(spark):
    all_chars = [chr(codepoint) for codepoint in range(sys.maxunicode + 1)]
    assert set(text.MAIL_SPACE) == set(filter(str.isspace, all_chars))
    actual = evaluate_column_function(
        spark, urls.find_urls, (f"www.a{char}b" for char in all_chars[:0x3100])
    )
    url_terminators = {body[5] for body, links in actual.items() if links == ["www.a"]}
    assert url_terminators == set(text.MAIL_SPACE + '<>,"')


def test_url_host_matches_urlsplit(spark):
    suffixes = generate_random_strings(
        ["a", "Bü", "_", ".", ":", "80", "@", "/", "?", "#", "\\", "|"], 7
    )
    suffixes |= {
        f"{userinfo}[2001:DB8::1]{rest}"
        for userinfo in ("", "a:b@")
        for rest in ("", ":8", "/[")
    }
    expected = {
        f"hTTps://{suffix}": urlsplit(f"https://{suffix}").hostname
        for suffix in suffixes
    }
    assert evaluate_column_function(spark, urls.url_host, expected) == expected


def test_base64_and_utf8_decoding_matches_stdlib(spark):
    def decode(data):
        unpadded = data.rstrip("=")
        if set(unpadded) & set("+/= \n") or len(unpadded) % 4 == 1:
            return None, "bad_base64"
        body = call_or_none(bytes.decode, base64.urlsafe_b64decode(unpadded + "=="))
        return body, "bad_utf8" if body is None else None

    samples = generate_random_strings(
        ["YWJj", "Pz8_", "Pj4-", "w6nD", "qQ", "7aCA", *"A=+/ \n"], 4
    )
    expected = {data: decode(data) for data in samples}
    decoded = evaluate_column_function(
        spark, lambda data: mime.decode_body_strict(F.array(data)), expected
    )
    assert {data: tuple(result) for data, result in decoded.items()} == expected


def test_parse_time_matches_fromisoformat(spark):
    dates = [
        f"{y}-{m}-{d}"
        for y in ("0000", 2023, 2024)
        for m in ("02", 2, 13)
        for d in (29, "00")
    ]
    times_of_day = [
        "23:59:59",
        "24:00:00",
        "10:60:00",
        "23:59:60",
        "1:00:00",
        "10:00:00.5",
        "10:00:00\n",
    ]
    samples = [
        f"{date}{sep}{time_of_day}"
        for date in dates
        for sep in " T"
        for time_of_day in times_of_day
    ]
    parsed = {value: call_or_none(datetime.fromisoformat, value) for value in samples}
    expected = {
        value: timestamp if str(timestamp) == value else None
        for value, timestamp in parsed.items()
    }
    assert any(expected.values())
    assert evaluate_column_function(spark, times.parse_time, samples) == expected


def test_ipv4_parsing_matches_ipaddress(spark):
    def parse_ipv4(host):
        return F.when(addresses.is_address(host), addresses.address_to_int(host))

    samples = generate_random_strings(
        ["0.", "9.", "99.", "199.", "249.", "255.", "256.", "300.", "1000.", "."], 5
    )
    parsed = {
        sample[:-1]: call_or_none(ipaddress.IPv4Address, sample[:-1])
        for sample in samples
    }
    actual = evaluate_column_function(spark, parse_ipv4, parsed)
    assert actual == {
        host: address and int(address) for host, address in parsed.items()
    }
