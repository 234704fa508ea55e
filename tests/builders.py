"""Row and table builders for tests. All names, addresses and messages are synthetic."""

import base64
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mailscope.functions.wire import WIRE_KEYS
from mailscope.schemas import INPUT_TABLE_SCHEMAS

MAILBOX = "ann@corp.example"
START = datetime(2024, 3, 10, 2, 30)
START_MILLIS = "1710037800000"


def minutes_after_start(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def encode_base64url(content: str | bytes) -> str:
    data = content.encode() if isinstance(content, str) else content
    return base64.urlsafe_b64encode(data).decode()


def make_mime_part(
    mime_type: str | None, data: str | None, *subparts: dict | None
) -> dict:
    return {
        "mime_type": mime_type,
        "body": {"data": data},
        "parts": list(subparts) or None,
    }


def make_message(
    mail_id: str,
    text: str = "",
    sender: str | None = "Bob <bob@shop.example>",
    *,
    headers: list[tuple] | None = None,
    data: str | None = None,
    parts: list | None = None,
    **overrides: object,
) -> dict:
    header_pairs = (
        [("Subject", "Hello"), ("From", sender)] if headers is None else headers
    )
    payload = {
        "headers": [
            pair and {"name": pair[0], "value": pair[1]} for pair in header_pairs
        ],
        "body": {"data": encode_base64url(text) if text else data},
        "parts": parts,
    }
    defaults = {
        "source_mail": MAILBOX,
        "label_ids": ["INBOX"],
        "internal_date": START_MILLIS,
    }
    return {"id": mail_id, "payload": payload, **defaults, **overrides}


def make_formatted_mail(
    mail_id: str, *hosts: str, sender: str = "bob@shop.example", **overrides: object
) -> dict:
    """Build a formatted mail row with one URL for each of ``hosts``."""
    urls = [f"https://{host}/" for host in hosts]
    base_domains = list(
        dict.fromkeys(host.rstrip(".").split(".")[-2:][0] for host in hosts)
    )
    username, _, domain = sender.rpartition("@")
    row = {
        "id": mail_id,
        "name": "Bob ",
        "email_address": sender,
        "username": username,
        "domain_name": domain,
        "email_received_on": str(START),
        "urls": ", ".join(urls),
        "url_domains": ", ".join(hosts),
        "base_domain": ", ".join(base_domains),
        "source_mail": MAILBOX,
        "list_urls": urls,
        "list_url_domains": list(hosts),
        "list_base_domains": base_domains,
    }
    return row | overrides


def to_wire_json(row: dict) -> str:
    return json.dumps(
        {WIRE_KEYS.get(column, column): value for column, value in row.items()}
    )


def make_landing_rows(*records: dict | str | None, first_seq: int = 1) -> list[dict]:
    """Build sequentially numbered landing rows from formatted rows or raw record contents."""
    return [
        {
            "seq": seq,
            "record_content": (
                to_wire_json(record) if isinstance(record, dict) else record
            ),
            "loaded_at": minutes_after_start(seq),
        }
        for seq, record in enumerate(records, start=first_seq)
    ]


def make_feed_rows(*entries: tuple[str, str | None]) -> list[dict]:
    """Build feed rows from ``(type, value)`` pairs, assigning providers round-robin."""
    providers = ["north", "south", "east", None]
    return [
        {
            "entry_id": entry_id,
            "report_id": entry_id // 3,
            "provider": providers[entry_id % len(providers)],
            "type": entry_type,
            "value": value,
            "listed_at": minutes_after_start(entry_id * 37 % 11 * 100 - 700.01),
        }
        for entry_id, (entry_type, value) in enumerate(entries)
    ]


def make_listing_page(
    poll_minute: int,
    page_no: int,
    mail_ids: list | None,
    token: str | None = None,
    **overrides,
) -> dict:
    row = {
        "source_mail": MAILBOX,
        "polled_at": minutes_after_start(poll_minute),
        "page_no": page_no,
        "messages": mail_ids and [{"id": mail_id} for mail_id in mail_ids],
        "next_page_token": token,
        "result_size_estimate": len(mail_ids or []),
    }
    return row | overrides


def make_redirect_check(url: str, final_url: str | None, minute: float = 0) -> dict:
    return {
        "url": url,
        "final_url": final_url,
        "checked_at": minutes_after_start(minute),
    }


def make_http_hop(
    url: str, status_code: int | None, next_url: str | None = None
) -> dict:
    return {"url": url, "status_code": status_code, "next_url": next_url}


def make_verdict(mail_id: str, is_phishing: bool | None, minute: float = 0) -> dict:
    key = {"id": mail_id, "source_mail": MAILBOX}
    return key | {
        "is_phishing": is_phishing,
        "reviewed_at": minutes_after_start(minute),
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLE_SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the input table ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, n_files: int = 1, **tables: list[dict]) -> str:
    """Write each input table round-robin to ``n_files`` Parquet files; omitted tables are empty."""
    for table_name in INPUT_TABLE_SCHEMAS:
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for file_index in range(n_files):
            rows = tables.get(table_name, [])[file_index::n_files]
            pq.write_table(
                make_arrow_table(table_name, rows), table_dir / f"{file_index}.parquet"
            )
    return str(data_dir)
