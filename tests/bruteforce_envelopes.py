"""Plain-Python versions of the envelope jobs, including a small AES-128 decryptor, for tests only."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

import pyarrow.parquet as pq

from tests import bruteforce_intake as intake_bf

BLOCKS = ("ORDER_TB_CONN", "SHIPMENT_TB_CONN", "FTP_CONN")


# -- AES-128 decryption (FIPS-197), tables derived from the field arithmetic ------------

def _xtime(a: int) -> int:
    a <<= 1
    return (a ^ 0x11B) if a & 0x100 else a


def _mul(a: int, b: int) -> int:
    r = 0
    while b:
        if b & 1:
            r ^= a
        a = _xtime(a)
        b >>= 1
    return r


def _sbox() -> list[int]:
    box = []
    for x in range(256):
        inv = next((y for y in range(1, 256) if _mul(x, y) == 1), 0) if x else 0
        s = inv
        for shift in range(1, 5):
            s ^= ((inv << shift) | (inv >> (8 - shift))) & 0xFF
        box.append(s ^ 0x63)
    return box


SBOX = _sbox()
INV_SBOX = [SBOX.index(i) for i in range(256)]


def _expand(key: bytes) -> list[list[int]]:
    words = [list(key[i:i + 4]) for i in range(0, 16, 4)]
    rcon = 1
    for i in range(4, 44):
        t = list(words[i - 1])
        if i % 4 == 0:
            t = [SBOX[b] for b in t[1:] + t[:1]]
            t[0] ^= rcon
            rcon = _xtime(rcon)
        words.append([a ^ b for a, b in zip(words[i - 4], t)])
    return [sum(words[r * 4:r * 4 + 4], []) for r in range(11)]


def _decrypt_block(block: bytes, rounds: list[list[int]]) -> bytes:
    s = [b ^ k for b, k in zip(block, rounds[10])]
    for r in range(9, -1, -1):
        # inverse shift rows (state is column-major)
        s = [s[((c - row) % 4) * 4 + row] for c in range(4) for row in range(4)]
        s = [INV_SBOX[b] for b in s]
        s = [b ^ k for b, k in zip(s, rounds[r])]
        if r:
            out = []
            for c in range(4):
                col = s[c * 4:c * 4 + 4]
                for row in range(4):
                    coeffs = ([14, 11, 13, 9] * 2)[4 - row:8 - row]
                    out.append(_mul(coeffs[0], col[0]) ^ _mul(coeffs[1], col[1]) ^ _mul(coeffs[2], col[2])
                               ^ _mul(coeffs[3], col[3]))
            s = out
    return bytes(s)


def aes_ecb_pkcs5_decrypt(data: bytes, key: bytes) -> bytes | None:
    if not data or len(data) % 16:
        return None
    rounds = _expand(key)
    plain = b"".join(_decrypt_block(data[i:i + 16], rounds) for i in range(0, len(data), 16))
    pad = plain[-1]
    if not 1 <= pad <= 16 or plain[-pad:] != bytes([pad]) * pad:
        return None
    return plain[:-pad]


# -- envelopes ---------------------------------------------------------------------------

def norm(key: str) -> str:
    return key.strip().upper().replace("-", "_")


def b64(value: str) -> bytes | None:
    if not re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}|[A-Za-z0-9+/]{3})?",
                        value):
        return None
    try:
        return base64.b64decode(value + "=" * (-len(value) % 4), validate=True)
    except binascii.Error:
        return None


class Digits(str):
    """A JSON number, kept as written."""


def scalar_text(v):
    if isinstance(v, (list, dict)) or (isinstance(v, tuple)):
        return None
    return {None: "null", True: "true", False: "false"}.get(v, v) if not isinstance(v, str) else v


def unpack(body: str):
    """(rows, error, missing): rows are (block, field, value)."""
    try:
        root = json.loads(body, object_pairs_hook=lambda pairs: ("obj", pairs), parse_float=Digits, parse_int=Digits,
                          parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return [], "EAI-1003", None

    def is_obj(x):
        return isinstance(x, tuple) and len(x) == 2 and x[0] == "obj"

    queue, env = [root], None
    while queue:
        node = queue.pop(0)
        if is_obj(node):
            if any(norm(k) == "APPLICANT_KEY" for k, _ in node[1]):
                env = node
                break
            queue.extend(v for _, v in node[1])
        elif isinstance(node, list):
            queue.extend(node)
    if env is None:
        env = root if is_obj(root) else ("obj", [])

    def first(name):
        for k, v in env[1]:
            if norm(k) == name:
                return True, v
        return False, None

    rows = []
    for name in ("APPLICANT_KEY", *BLOCKS, "SAMPLE_DATA"):
        found, v = first(name)
        if name in BLOCKS:
            fields = {}
            if found and is_obj(v):
                for k, x in v[1]:
                    if not is_obj(x) and not isinstance(x, list):
                        fields[norm(k)] = scalar_text(x)
            if not fields:
                return [], "EAI-1001", name
            rows += [(name, k, x) for k, x in fields.items()]
        else:
            text = v if found and isinstance(v, str) and not isinstance(v, Digits) else None
            if text is None or not text.strip():
                return [], "EAI-1001", name
            rows.append(("ROOT", name, text))
    return rows, None, None


def run(base: str, passphrase: str = "4417-0093-2281"):
    key = hashlib.sha1(passphrase.encode("utf-8")).digest()[:16]
    out = {"unpacked": [], "decrypted": [], "samples": [], "outcomes": {}, "settings": []}
    for e in pq.read_table(f"{base}/envelopes.parquet").to_pylist():
        eid = e["envelope_id"]
        rows, error, missing = unpack(e["body"])
        if error:
            out["unpacked"].append((eid, None, missing, None, error))
            out["outcomes"][eid] = (e["received_at"].date(), "UNPARSABLE" if error == "EAI-1003" else "INCOMPLETE")
            continue
        out["unpacked"] += [(eid, b, f, v, None) for b, f, v in rows]
        dec, bad = [], False
        for b, f, v in rows:
            if b == "ROOT":
                continue
            raw = b64(v)
            plain = aes_ecb_pkcs5_decrypt(raw, key) if raw is not None else None
            try:
                text = plain.decode("utf-8") if plain is not None else None
            except UnicodeDecodeError:
                text = None
            bad |= text is None
            dec.append((eid, b, f, text, None if text is not None else "EAI-1004"))
        out["decrypted"] += dec
        sample = b64(dict(((b, f), v) for b, f, v in rows)[("ROOT", "SAMPLE_DATA")])
        if sample is None:
            outcome = "BAD_SAMPLE"
        else:
            outcome = "UNDECRYPTABLE" if bad else "OK"
            text, err = intake_bf.decode(sample)
            records = intake_bf.shred(text) if err is None else None
            for kind, seq, fields in records or []:
                out["samples"].append((eid, kind, seq, fields))
        out["outcomes"][eid] = (e["received_at"].date(), outcome)
        if not bad:
            tenant = intake_bf.trim(dict(((b, f), v) for b, f, v in rows)[("ROOT", "APPLICANT_KEY")])
            out["settings"] += [(eid, tenant, b, f, t) for (_, b, f, t, _) in dec if t is not None]
    return out
