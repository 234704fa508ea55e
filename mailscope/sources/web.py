"""Resolve link redirects with live HTTP requests or by replaying recorded responses.

Links come from untrusted mail. To prevent SSRF and DNS rebinding, requests only go to the exact IP
address that was validated as public. Each link has a deadline, and response bodies are never read.
"""

import http.client
import ipaddress
import re
import socket
import ssl
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing, contextmanager, suppress
from typing import NamedTuple
from urllib.parse import quote, urljoin, urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.urls import url_host
from mailscope.scaling.fanout import spread
from mailscope.session import pickle_module_by_value

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_HOPS = 30
# Total timeout per link, covering all DNS lookups, connections and responses.
TIMEOUT_SECONDS = 30.0

RESOLVED = "resolved"
UNREACHABLE = "unreachable"
TOO_MANY = "too_many"
REFUSED = "refused"
INVALID = "invalid"

_DEFAULT_PORTS = {"http": 80, "https": 443}
_URL_PUNCTUATION = "%/:=&?~+!$,;'@()*[]"
_AUTHORITY = re.compile(r"https?://([^/?#]*)", re.IGNORECASE | re.ASCII)
_HOST = re.compile(r"[^\[]*\[([^\]]*)\]|([^:]*)")


class Response(NamedTuple):
    """The status code and redirect location of an HTTP response."""

    status: int
    location: str | None


class RefusedRequest(Exception):
    """Raised when a request is blocked because its target is not allowed."""


# Requests a URL, given a ``time.monotonic`` deadline. Any returned location is an absolute URL.
Requester = Callable[[str, float], Response]


def fetch_redirects(
    links_df: DataFrame,
    request: Requester | None = None,
    max_hops: int = MAX_HOPS,
    max_connections: int = 8,
    tasks_per_host: int = 4,
) -> DataFrame:
    """Run ``follow_redirects`` on each ``url``, adding ``outcome``, ``final_url`` and ``n_hops``.

    Without ``request``, each link replays its own ``recorded`` responses. With it, each task makes
    up to ``max_connections`` concurrent requests, and links to the same host go to at most
    ``tasks_per_host`` tasks, which limits the load on a URL shortener. Materialize the result
    before using it, because recomputing it repeats the requests.
    """

    def resolve(
        url: str, recorded_responses: Iterable[dict] | None
    ) -> tuple[str, str | None, int]:
        return follow_redirects(
            url, request or _make_replay_requester(recorded_responses), max_hops
        )

    @F.pandas_udf("outcome string, final_url string, n_hops int")
    def follow_redirects_udf(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                results = (pool.map if request else map)(resolve, *batch)
                yield pd.DataFrame(results, columns=["outcome", "final_url", "n_hops"])

    pickle_module_by_value(__name__)
    if request:
        salt = F.pmod(F.hash("url"), tasks_per_host)
        links_df = spread(links_df, url_host(F.col("url")), salt).withColumn(
            "recorded", F.lit("")
        )
    results_df = links_df.withColumn(
        "end", follow_redirects_udf.asNondeterministic()("url", "recorded")
    )
    return results_df.select(*links_df.columns, "end.*").drop("recorded")


def follow_redirects(
    url: str,
    request: Requester,
    max_hops: int = MAX_HOPS,
    timeout: float = TIMEOUT_SECONDS,
) -> tuple[str, str | None, int]:
    """Follow a URL's redirect chain and return ``(outcome, final_url, n_hops)``.

    Any non-redirect response ends the chain. A URL without a host is ``invalid``, and one that
    points to a private address is ``refused``. Neither is requested.
    """
    deadline = time.monotonic() + timeout
    for n_hops in range(max_hops + 1):
        if not (host := _parse_host(url)):
            return INVALID, None, n_hops
        if _is_private(host.rstrip(".")):
            return REFUSED, None, n_hops
        try:
            status, location = request(url, deadline)
        except RefusedRequest:
            return REFUSED, None, n_hops
        except (OSError, ValueError, http.client.HTTPException):
            return UNREACHABLE, None, n_hops
        if status not in REDIRECT_STATUSES or not location:
            return RESOLVED, url, n_hops
        url = location
    return TOO_MANY, None, max_hops


def request_public(url: str, deadline: float) -> Response:
    """Send a GET request to an HTTP(S) URL, allowing only public hosts and default ports."""
    parts = urlsplit(url)
    port = _DEFAULT_PORTS.get(parts.scheme)
    if port is None or parts.port not in (None, port) or not parts.hostname:
        raise RefusedRequest(url)
    host = parts.hostname.encode("idna").decode("ascii")
    target = quote(
        f"{parts.path or '/'}?{parts.query}".removesuffix("?"), safe=_URL_PUNCTUATION
    )

    with closing(http.client.HTTPConnection(host, port)) as connection:
        connection.default_port = port
        address = _resolve_public_address(host, port, deadline)
        connection.sock = socket.create_connection(
            (address, port), _seconds_left(deadline)
        )
        if parts.scheme == "https":
            ssl_context = ssl.create_default_context()
            connection.sock.settimeout(_seconds_left(deadline))
            connection.sock = ssl_context.wrap_socket(
                connection.sock, server_hostname=host
            )
        with _enforce_deadline(connection.sock, _seconds_left(deadline)):
            connection.request("GET", target)
            with connection.getresponse() as response:
                location = response.getheader("Location")
                return Response(response.status, location and urljoin(url, location))


def _make_replay_requester(recorded_responses: Iterable[dict] | None) -> Requester:
    hops_by_url = (
        {}
        if recorded_responses is None
        else {hop["url"]: hop for hop in recorded_responses}
    )

    def request(url: str, _: float) -> Response:
        if url not in hops_by_url:
            raise TimeoutError(url)
        return Response(hops_by_url[url]["status_code"], hops_by_url[url]["next_url"])

    return request


def _parse_host(url: str) -> str:
    """Extract a URL's host as ``url_host`` does, or return an empty string if it has none."""
    authority = match[1] if (match := _AUTHORITY.match(url)) else ""
    if ("[" in authority) != ("]" in authority):
        return ""
    return "".join(_HOST.match(authority.rpartition("@")[2]).groups("")).lower()


def _is_private(host: str) -> bool:
    try:
        address = ipaddress.ip_address(host)
    except ValueError:
        return host == "localhost"
    return not address.is_global or address.is_multicast or address.is_reserved


def _resolve_public_address(host: str, port: int, deadline: float) -> str:
    """Resolve ``host`` to an IP address, refusing it unless all its addresses are public.

    A DNS lookup cannot be interrupted, so it runs in a daemon thread that is abandoned on timeout.
    """
    dns_future: Future[list[tuple]] = Future()

    def resolve_host() -> None:
        try:
            dns_future.set_result(
                socket.getaddrinfo(host, port, type=socket.SOCK_STREAM)
            )
        except (OSError, ValueError) as error:
            dns_future.set_exception(error)

    threading.Thread(target=resolve_host, daemon=True).start()
    addresses = [entry[4][0] for entry in dns_future.result(_seconds_left(deadline))]
    if any(map(_is_private, addresses)):
        raise RefusedRequest(host)
    return addresses[0]


def _seconds_left(deadline: float) -> float:
    if (seconds := deadline - time.monotonic()) <= 0:
        raise TimeoutError("the link's time is up")
    return seconds


@contextmanager
def _enforce_deadline(connection: socket.socket, seconds: float) -> Iterator[None]:
    """Enforce a total timeout on the block.

    Socket timeouts apply per read, so a server can bypass them by sending its response slowly.
    """
    expired = threading.Event()

    def abort_connection() -> None:
        expired.set()
        with suppress(OSError):
            connection.shutdown(socket.SHUT_RDWR)

    timer = threading.Timer(seconds, abort_connection)
    timer.start()
    try:
        yield
    finally:
        timer.cancel()
    if expired.is_set():
        raise TimeoutError("the answer was cut off")
