"""A plain-Python version of order intake, message by message, for comparing with the Spark jobs.

It reads the tables with pyarrow, decodes with Python's codec, parses with
``xml.dom.minidom`` and applies every rule in a loop, so it shares no code
with the library.  It is only meant for the small test tables.  Python's
``euc_kr`` codec accepts a few thousand rare syllables (written as eight-byte
sequences) that the JVM's EUC-KR refuses; the test tables hold none of them,
so the two agree there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

HEADER_FIELDS = ("USER_ID", "NAME", "ADDRESS", "STATUS")
ITEM_FIELDS = ("USER_ID", "ITEM_ID", "ITEM_NAME", "PRICE")
FIELDS = {"HEADER": HEADER_FIELDS, "ITEM": ITEM_FIELDS}
RECEIPT = ("order_id", "user_id", "item_id", "tenant_key", "name", "address", "item_name", "price")
ASCII_WS = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f ")
SERIAL = re.compile(r"[A-Z][0-9]{9}")


def java_ws(ch: str) -> bool:
    """Character.isWhitespace: space separators except no-break ones, plus the listed controls."""
    import unicodedata

    if ch in ASCII_WS:
        return True
    return unicodedata.category(ch) in ("Zs", "Zl", "Zp") and ch not in "\u00a0\u2007\u202f"


def blank(v) -> bool:
    return v is None or all(java_ws(c) for c in v)


def trim(v: str) -> str:
    return v.strip("".join(chr(i) for i in range(0x21)))


def read(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def decode(payload: bytes):
    """(text, error_code)."""
    if payload is None or all(chr(b) in ASCII_WS for b in payload):
        return None, "EAI-1003"
    try:
        text = payload.decode("euc_kr")
    except UnicodeDecodeError:
        return None, "EAI-1004"
    if blank(text):
        return None, "EAI-1003"
    return text, None


def own_text(el) -> str:
    return "".join(n.data for n in el.childNodes if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE))


def shred(text: str):
    """List of (kind, seq, fields) or None when the text is not acceptable XML."""
    try:
        doc = minidom.parseString(("<ROOT>" + text + "</ROOT>").encode("utf-8"))
    except (ExpatError, ValueError):
        return None
    if doc.doctype is not None:
        return None
    records, seqs = [], Counter()

    def walk(node):
        for child in node.childNodes:
            if child.nodeType != child.ELEMENT_NODE:
                continue
            if child.tagName in FIELDS:
                seqs[child.tagName] += 1
                fields = {}
                for f in child.childNodes:
                    if f.nodeType == f.ELEMENT_NODE and f.tagName in FIELDS[child.tagName]:
                        value = trim(own_text(f))
                        if value:
                            fields[f.tagName] = value
                records.append((child.tagName, seqs[child.tagName], fields))
            walk(child)

    walk(doc.documentElement)
    return records


def violations(records):
    out = []
    ordered = sorted(records, key=lambda r: (0 if r[0] == "HEADER" else 1, r[1]))
    for kind, seq, fields in ordered:
        names = FIELDS[kind]
        for f in names:
            if blank(fields.get(f)):
                out.append(("V-01" if kind == "HEADER" else "V-02", kind, seq, f, None))
        for f in names:
            v = fields.get(f)
            if not blank(v) and len(v.encode("utf-8")) > 100:
                out.append(("V-06", kind, seq, f, len(v.encode("utf-8"))))
        if kind == "ITEM":
            p = fields.get("PRICE")
            if not blank(p) and not re.fullmatch(r"[0-9]+", p):
                out.append(("V-05", kind, seq, "PRICE", None))
    return out


def encodable(v, charset) -> bool:
    try:
        v.encode("euc_kr" if charset.upper() == "EUC-KR" else "utf-8")
        return True
    except UnicodeEncodeError:
        return False


def run(base: str) -> dict:
    messages, seen = [], set()
    for m in read(base, "order_messages"):
        if m["msg_id"] not in seen:
            seen.add(m["msg_id"])
            messages.append(m)
    tenants = {t["tenant_key"]: t for t in read(base, "tenants")}
    greatest = {}
    stored_keys = set()
    for o in read(base, "order_tb"):
        stored_keys.add((o["order_id"], o["tenant_key"]))
        k = o["tenant_key"]
        if k not in greatest or o["order_id"] > greatest[k]:
            greatest[k] = o["order_id"]

    out = {"decoded": {}, "records": [], "counts": {}, "violations": [], "duplicates": {}, "receipt": {},
           "results": {}, "skips": [], "rows": [], "tenants": tenants, "greatest": greatest,
           "messages": {m["msg_id"]: m for m in messages}, "stored_keys": set()}
    passed = []
    for m in messages:
        mid, tenant = m["msg_id"], m["tenant_key"]
        text, error = decode(m["payload"])
        out["decoded"][mid] = (len(m["payload"]), text, error)
        records = None
        if error is None:
            records = shred(text)
            if records is None:
                error = "EAI-1003"
        skips, rows = [], []
        if records is not None:
            for kind, seq, f in records:
                out["records"].append((mid, kind, seq, f))
            headers = [(s, f) for k, s, f in records if k == "HEADER"]
            items = [(s, f) for k, s, f in records if k == "ITEM"]
            header_users = [f.get("USER_ID") for _, f in headers]
            item_users = {f.get("USER_ID") for _, f in items}
            matched_items = [(s, f) for s, f in items if f.get("USER_ID") in set(header_users)]
            out["counts"][mid] = (len(headers), len(items), len(matched_items))
            v = violations(records)
            out["violations"] += [(mid, i + 1, *x) for i, x in enumerate(v)]
            if v and error is None:
                error = "EAI-1001"
            with_items = [(s, f) for s, f in headers if f.get("USER_ID") in item_users]
            nth, repeats = Counter(), []
            for s, f in with_items:
                nth[f.get("USER_ID")] += 1
                if nth[f.get("USER_ID")] >= 2:
                    repeats.append((s, f.get("USER_ID")))
            if repeats:
                first = min(repeats)
                out["duplicates"][mid] = (first[0], first[1], len(repeats))
                if error is None:
                    error = "EAI-1002"
            for hs, h in headers:
                for its, it in items:
                    if it.get("USER_ID") == h.get("USER_ID"):
                        rows.append({"msg_id": mid, "header_seq": hs, "item_seq": its, "tenant_key": tenant,
                                     "user_id": it.get("USER_ID"), "item_id": it.get("ITEM_ID"),
                                     "name": h.get("NAME"), "address": h.get("ADDRESS"),
                                     "item_name": it.get("ITEM_NAME"), "price": it.get("PRICE")})
            if error is None:
                charset = tenants.get(tenant, {}).get("receipt_charset")
                for r in rows:
                    bad = next((f for f in RECEIPT[1:] if r[f] is None or re.search(r"[\^\r\n]", r[f])), None)
                    if bad:
                        out["receipt"][mid] = (r["item_seq"], bad, "EAI-1002")
                        break
                    bad = next((f for f in RECEIPT[1:] if charset and not encodable(r[f], charset)), None)
                    if bad:
                        out["receipt"][mid] = (r["item_seq"], bad, "EAI-3004")
                        break
                if mid in out["receipt"]:
                    error = out["receipt"][mid][2]
            if error is None:
                owner = trim(tenants[tenant]["owner_name"]) if tenant in tenants else None
                if owner is None or "/" in owner or re.search(r"[\x00-\x1f\x7f]", owner):
                    error = "EAI-4005"
            if error is None and tenant in greatest and not SERIAL.fullmatch(greatest[tenant]):
                error = "EAI-4002"
            if error is None:
                skips = [(mid, "ORPHAN_ITEM", s, f.get("ITEM_ID")) for s, f in items
                         if f.get("USER_ID") not in set(header_users)]
                skips += [(mid, "HEADER_WITHOUT_ITEM", s, f.get("USER_ID")) for s, f in headers
                          if f.get("USER_ID") not in item_users]
        if error is None:
            passed.append((m["occurred_at"], mid, rows))
            detail = dict(Counter(r for _, r, _, _ in skips))
            out["results"][mid] = (tenant, "PARTIAL" if skips else "SUCCESS", len(rows), len(skips), detail, None)
            out["skips"] += skips
        else:
            out["results"][mid] = (tenant, "FAIL", 0, 0, {}, error)

    out["stored_keys"] = stored_keys
    next_index = defaultdict(int)
    for k, g in greatest.items():
        next_index[k] = (ord(g[0]) - 65) * 10**9 + int(g[1:]) + 1 if SERIAL.fullmatch(g) else 0
    for _, _, rows in sorted(passed, key=lambda p: (p[0], p[1])):
        for r in sorted(rows, key=lambda r: (r["header_seq"], r["item_seq"])):
            i = next_index[r["tenant_key"]]
            next_index[r["tenant_key"]] = i + 1
            out["rows"].append({**r, "order_id": f"{chr(65 + i // 10**9)}{i % 10**9:09d}", "status": "N"})
    return out
