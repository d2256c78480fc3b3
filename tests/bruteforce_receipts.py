"""Plain-Python versions of the receipt-file jobs, for comparing with the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

FIELDS = ("order_id", "user_id", "item_id", "tenant_key", "name", "address", "item_name", "price")


def read(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def codec(charset):
    if charset is None:
        return None
    return "euc_kr" if charset.upper() == "EUC-KR" else "utf-8"


def trim(v: str) -> str:
    return v.strip("".join(chr(i) for i in range(0x21)))


def file_lines(base: str):
    """path -> list of (line_no, line, problem) or None when undecodable."""
    tenants = {t["tenant_key"].lower(): t for t in read(base, "tenants")}
    out = {}
    for f in read(base, "receipt_files"):
        folder = f["path"].split("/")[2]
        t = tenants.get(folder)
        try:
            text = f["content"].decode(codec(t["receipt_charset"]) if t else "no-such-codec")
        except (UnicodeDecodeError, LookupError):
            out[f["path"]] = None
            continue
        pieces = text.split("\n")
        lines = []
        for i, piece in enumerate(pieces):
            last = i == len(pieces) - 1
            if last and piece == "":
                continue
            problem = "NO_EOL" if last else ("CRLF" if piece.endswith("\r") else None)
            line = piece[:-1] if piece.endswith("\r") else piece
            lines.append((i + 1, line, problem))
        out[f["path"]] = lines
    return out


def parse_receipt_files(base: str):
    rows = []
    for path, lines in file_lines(base).items():
        if lines is None:
            rows.append((path, None, *[None] * 8, "UNDECODABLE"))
            continue
        for n, line, problem in lines:
            parts = line.split("^")
            if len(parts) != 8:
                rows.append((path, n, *[None] * 8, "FIELD_COUNT"))
            else:
                rows.append((path, n, *parts, problem))
    return rows


def rebuild_receipts(base: str, since: dt.date | None = None):
    tenants = {t["tenant_key"]: t for t in read(base, "tenants")}
    groups = {}
    for o in read(base, "order_tb"):
        if since is not None and (o["create_time"] is None or o["create_time"].date() < since):
            continue
        groups.setdefault((o["tenant_key"], o["create_time"]), []).append(o)
    out = {}
    for (tenant, at), rows in groups.items():
        t = tenants.get(tenant)
        text = "".join("^".join(r[f] or "" for f in FIELDS) + "\n" for r in sorted(rows, key=lambda r: r["order_id"]))
        try:
            content = text.encode(codec(t["receipt_charset"]))
            error = None
        except (UnicodeEncodeError, TypeError, AttributeError):
            content, error = None, "EAI-3004"
        name = f"RCPT_{trim(t['owner_name']).replace('/', '_')}_{at:%Y%m%d%H%M%S}.txt" if t and at else None
        out[(tenant, at)] = (name, len(rows), content, None if content is None else len(content), error)
    return out


def verify_receipts(base: str):
    files = read(base, "receipt_files")
    since = min(f["modification_time"] for f in files).date()
    listing = {}
    for f in files:
        parts = f["path"].split("/")
        listing[(parts[2], parts[-1])] = f["length"]
    out = set()
    for (tenant, _), (name, _, _, size, _) in rebuild_receipts(base, since).items():
        stored = listing.get((tenant.lower(), name))
        finding = "MISSING" if stored is None else ("SIZE_MISMATCH" if stored != size else "OK")
        out.add((tenant, name, size, stored, finding))
    return out


def reconcile_receipts(base: str):
    orders = {}
    for o in read(base, "order_tb"):
        orders.setdefault((o["order_id"], o["tenant_key"]), o)
    out = []
    listed = set()
    for path, lines in file_lines(base).items():
        for n, line, _ in lines or []:
            parts = line.split("^")
            if len(parts) != 8:
                out.append((path, "BAD_LINE", n, None, None))
                continue
            rec = dict(zip(FIELDS, parts))
            listed.add((path, rec["order_id"], rec["tenant_key"]))
            o = orders.get((rec["order_id"], rec["tenant_key"]))
            if o is None:
                out.append((path, "NO_ORDER", n, rec["order_id"], None))
                continue
            for f in FIELDS:
                if rec[f] != (o[f] or ""):
                    out.append((path, "MISMATCH", n, rec["order_id"], f))
    for f in read(base, "receipt_files"):
        path = f["path"]
        folder = path.split("/")[2]
        stamp = path.rsplit("_", 1)[-1][:-4] if path.endswith(".txt") else ""
        try:
            second = dt.datetime.strptime(stamp, "%Y%m%d%H%M%S")
        except ValueError:
            continue
        for (oid, tenant), o in orders.items():
            at = o["create_time"]
            if tenant.lower() == folder and at is not None and at.replace(microsecond=0) == second:
                if (path, oid, tenant) not in listed:
                    out.append((path, "MISSING_LINE", None, oid, None))
    return out
