"""Tests for live redirect resolution, using mocked responses instead of network access."""

import io
import socket
import ssl
import threading
import time
from itertools import pairwise
from unittest import mock

import pytest
from pyspark import TaskContext

from mailscope.plans.links.jobs import fetch_live_redirects
from mailscope.sources import web
from tests.builders import make_http_hop, make_message, write_tables
from tests.support import assert_matches_sql, collect_sorted_rows

# Any globally routable address will do: no test connects to it.
PUBLIC_ADDRESS = "1.2.3.4"
EXPECTED_TIMEOUT = pytest.approx(web.TIMEOUT_SECONDS, abs=5)


@pytest.fixture
def network():
    """Mock DNS and socket connections so that every hostname resolves to a public IP address."""
    with mock.patch.multiple(
        socket, getaddrinfo=mock.DEFAULT, create_connection=mock.DEFAULT
    ):
        mock_dns_resolution(PUBLIC_ADDRESS)
        yield socket.create_connection


def mock_dns_resolution(*addresses):
    socket.getaddrinfo.return_value = [
        (0, 0, 0, "", (address, 80)) for address in addresses
    ]


def mock_http_responses(socket_factory, *responses):
    socket_factory.return_value.makefile.side_effect = [
        io.BytesIO(f"HTTP/1.1 {response}\r\n\r\n".encode()) for response in responses
    ]


def test_redirects_are_followed_using_validated_ip(network):
    mock_http_responses(network, "302 Found\r\nLocation: ../end?x=1", "404 Not Found")
    result = web.follow_redirects(
        "http://user@bücher.example/a/ü#top", web.request_public
    )
    assert result == (web.RESOLVED, "http://user@bücher.example/end?x=1", 1)
    network.assert_called_with((PUBLIC_ADDRESS, 80), EXPECTED_TIMEOUT)
    first_request = network.return_value.sendall.call_args_list[0].args[0]
    assert first_request.startswith(
        b"GET /a/%C3%BC HTTP/1.1\r\nHost: xn--bcher-kva.example\r\n"
    )


def test_https_verifies_certificate_against_hostname_not_ip(network):
    with mock.patch.object(
        ssl.SSLContext, "wrap_socket", autospec=True
    ) as mock_wrap_socket:
        mock_http_responses(mock_wrap_socket, "200 OK")
        deadline = time.monotonic() + web.TIMEOUT_SECONDS
        assert web.request_public("https://shop.example/", deadline) == (200, None)
    network.assert_called_once_with((PUBLIC_ADDRESS, 443), EXPECTED_TIMEOUT)
    ssl_context = mock_wrap_socket.call_args.args[0]
    assert ssl_context.check_hostname and ssl_context.verify_mode == ssl.CERT_REQUIRED
    assert mock_wrap_socket.call_args.kwargs == {"server_hostname": "shop.example"}
    network.return_value.sendall.assert_not_called()


@pytest.mark.parametrize(
    "address",
    [
        "127.0.0.1",
        "10.1.2.3",
        "169.254.169.254",
        "100.64.0.1",
        "224.0.0.1",
        "::1",
        "::ffff:a00:1",
    ],
)
def test_host_resolving_to_any_non_public_ip_is_refused(network, address):
    mock_dns_resolution(PUBLIC_ADDRESS, address)
    assert web.follow_redirects("http://bit.ly.example/a", web.request_public) == (
        web.REFUSED,
        None,
        0,
    )
    network.assert_not_called()


@pytest.mark.parametrize(
    ("target", "outcome"),
    [
        ("file:///etc/hosts", web.INVALID),
        ("ftp://x.example", web.INVALID),
        ("http://x.example:22/", web.REFUSED),
        ("http://LocalHost./", web.REFUSED),
    ],
)
def test_redirect_to_disallowed_target_is_not_followed(network, target, outcome):
    mock_http_responses(network, f"301 Moved\r\nLocation: {target}")
    assert web.follow_redirects("http://bit.ly.example/a", web.request_public) == (
        outcome,
        None,
        1,
    )
    network.assert_called_once()


def test_redirect_loop_stops_at_hop_limit(network):
    mock_http_responses(network, *["307 Again\r\nLocation: /a"] * 4)
    assert web.follow_redirects("http://x.example/a", web.request_public, 3) == (
        web.TOO_MANY,
        None,
        3,
    )


def test_stalled_response_times_out_and_disconnects(network):
    disconnected = threading.Event()
    connection = network.return_value
    connection.shutdown.side_effect = lambda _: disconnected.set()
    connection.makefile.return_value.readline.side_effect = (
        lambda _: disconnected.wait(5) and b""
    )
    result = web.follow_redirects("http://x.example/", web.request_public, timeout=0.5)
    assert result == (web.UNREACHABLE, None, 0) and disconnected.is_set()


def test_stalled_dns_lookup_times_out(network):
    timed_out = threading.Event()
    socket.getaddrinfo.side_effect = lambda *_, **__: timed_out.wait(5) or mock.DEFAULT
    result = web.follow_redirects("http://x.example/", web.request_public, timeout=0.05)
    timed_out.set()
    assert result == (web.UNREACHABLE, None, 0)
    network.assert_not_called()


@pytest.mark.parametrize(
    ("url", "outcome"),
    [
        ("http://[x.example/", web.INVALID),
        ("http://x.example:port/", web.UNREACHABLE),
        ("http://a..b/", web.UNREACHABLE),
    ],
)
def test_malformed_url_returns_failure_without_raising(network, url, outcome):
    assert web.follow_redirects(url, web.request_public) == (outcome, None, 0)


def test_fetch_redirects_limits_tasks_per_host(spark):
    def fake_request(url, _):
        return (
            200 if "task" in url else 302
        ), f"http://task{TaskContext.get().partitionId()}.test"

    links_df = spark.range(200).selectExpr("concat('http://short.example/', id) AS url")
    rows = web.fetch_redirects(links_df, fake_request, tasks_per_host=2).collect()
    assert len(rows) == 200 and {row.outcome for row in rows} == {web.RESOLVED}
    assert len({row.final_url for row in rows}) <= 2


def test_recorded_responses_are_validated_like_live_responses(spark, tmp_path):
    expected_by_target = {
        "http://end.example/": (web.RESOLVED, "http://end.example/", 1),
        "http://long.example/1": (web.RESOLVED, "http://long.example/30", 30),
        "http://long.example/0": (web.TOO_MANY, None, 30),
        "http://user@192.0.2.1.:80/": (web.REFUSED, None, 1),
        "http://[::1]/": (web.REFUSED, None, 1),
        "mailto:a@b.example": (web.INVALID, None, 1),
        "http://silent.example/": (web.UNREACHABLE, None, 1),
    }
    short_links = {
        f"https://bit.ly/{index}": target
        for index, target in enumerate(expected_by_target)
    }
    hops = [make_http_hop(link, 301, target) for link, target in short_links.items()]
    hops += [
        make_http_hop(url, 302, next_url)
        for url, next_url in pairwise(f"http://long.example/{n}" for n in range(31))
    ]
    hops += [
        make_http_hop(url, 404)
        for url in ("http://end.example/", "http://long.example/30")
    ]
    hops += [
        make_http_hop("http://[::1]/", 200),
        make_http_hop("http://silent.example/", None, "http://end.example/"),
    ]
    data_dir = write_tables(
        tmp_path,
        mail_messages=[make_message("a", " ".join(short_links))],
        http_hops=hops,
    )
    redirects_df = fetch_live_redirects(spark, data_dir)
    assert collect_sorted_rows(redirects_df) == [
        (link, *expected_by_target[target]) for link, target in short_links.items()
    ]
    assert_matches_sql(redirects_df, "fetch_live_redirects", data_dir)
