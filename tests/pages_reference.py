"""A plain-Python, page-by-page statement of the dump-page rules, used to check the Spark jobs."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

CODE_OPEN = re.compile(r"<code(\s[^>]*)?>", re.I)
INNER_TAG = re.compile(r"<[^<>]*>")
LONE_QUOTE = re.compile(r"(?<!\w)'|'(?!\w)")
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]
INT = re.compile(r"[+-]?[0-9]+")


def pages(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/dump_pages.parquet").to_pylist()


def decode(page: dict) -> tuple[bool, str | None]:
    cs = (page["charset"] or "utf-8").lower()
    if cs == "iso-8859-1":
        return True, page["body"].decode("latin-1")
    try:
        return True, page["body"].decode("utf-8")
    except UnicodeDecodeError:
        return False, None


def payload(text: str) -> tuple[bool, str | None]:
    opening = CODE_OPEN.search(text)
    if not opening:
        return False, None
    rest = text[opening.end():]
    end = rest.lower().find("</code>")
    p = INNER_TAG.sub("", rest if end < 0 else rest[:end])
    for entity, char in ENTITIES:
        p = p.replace(entity, char)
    return True, p


def section(p: str, start: str, tag: str) -> list[str]:
    i = p.find(start)
    if i < 0:
        return []
    out = []
    for line in p[i:].split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if line.startswith(tag):
            out.append(line)
    return out


def integer(s: str | None, bits: int = 64):
    if s is None:
        return None
    t = s.strip()
    if not INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def records(lines: list[str], names: list[str], strip: bool):
    """(line_no, line, fields by name or None, reject) for every data line."""
    if not lines:
        return []
    conv = (lambda s: LONE_QUOTE.sub("", s)) if strip else (lambda s: s)
    header = [h.strip() for h in conv(lines[0]).split(";")]
    out = []
    for no, line in enumerate(lines[1:], start=1):
        f = conv(line).split(";")
        vals = {}
        for n in names:
            vals[n] = f[header.index(n)] if n in header and header.index(n) < len(f) else None
        out.append((no, line, vals, len(f) > len(header)))
    return out


def parse(tables_dir: str) -> dict:
    """Everything the page jobs derive, computed page by page."""
    res = {"scan": [], "payload": [], "node_lines": [], "edge_lines": [], "stripped": [],
           "node_rows": [], "edge_rows": [], "rejects": [], "outcomes": []}
    for pg in pages(tables_dir):
        ok, text = decode(pg)
        res["scan"].append((pg["page_id"], ok, text))
        has, p = (False, None)
        nl, el = [], []
        node_ids, edge_ids, dropped = set(), set(), 0
        if ok:
            has, p = payload(text)
            res["payload"].append((pg["page_id"], has, p))
            if p is not None:
                nl = section(p, "e;eid", "e;")
                el = section(p, "r;rid", "r;")
                for i, line in enumerate(nl):
                    res["node_lines"].append((pg["page_id"], i, line, i == 0))
                    res["stripped"].append((pg["page_id"], i, LONE_QUOTE.sub("", line)))
                for i, line in enumerate(el):
                    res["edge_lines"].append((pg["page_id"], i, line, i == 0))
                for no, line, v, long in records(nl, ["eid", "name", "type", "w", "formated name"], True):
                    eid = integer(v["eid"])
                    reason = "too_many_fields" if long else ("bad_id" if eid is None else None)
                    if reason:
                        dropped += 1
                        res["rejects"].append((pg["page_id"], "node", no, line, reason))
                    else:
                        node_ids.add(eid)
                        res["node_rows"].append(((pg["fetched_at"], pg["page_id"], -no), eid, v["name"],
                                                 integer(v["type"], 32), integer(v["w"]), v["formated name"]))
                for no, line, v, long in records(el, ["rid", "node1", "node2", "type", "w"], False):
                    ids = [integer(v["rid"]), integer(v["node1"]), integer(v["node2"]), integer(v["type"], 32)]
                    reason = "too_many_fields" if long else ("bad_id" if any(x is None for x in ids) else None)
                    if reason:
                        dropped += 1
                        res["rejects"].append((pg["page_id"], "edge", no, line, reason))
                    else:
                        edge_ids.add(ids[0])
                        res["edge_rows"].append(((pg["fetched_at"], pg["page_id"], -no), *ids, integer(v["w"], 32),
                                                 pg["fetched_at"]))
        if not ok:
            outcome = "bad_encoding"
        elif pg["http_status"] != 200:
            outcome = "server_error"
        elif not has:
            outcome = "no_code"
        elif len(nl) <= 1 and len(el) <= 1:
            outcome = "empty"
        else:
            outcome = "parsed"
        counted = outcome in ("parsed", "empty")
        res["outcomes"].append((pg["page_id"], outcome, len(node_ids) if counted else 0,
                                len(edge_ids) if counted else 0, dropped if counted else 0))
    return res


def latest(rows: list[tuple], key_index: int) -> dict:
    best: dict = {}
    for r in rows:
        k = r[key_index]
        if k not in best or r[0] > best[k][0]:
            best[k] = r
    return best


def missing_terms(tables_dir: str) -> dict:
    per: dict = {}
    for pg in pages(tables_dir):
        code = bool(CODE_OPEN.search(pg["body"].decode("latin-1")))
        d = per.setdefault(pg["term"], {"pages": 0, "last": None, "code": False})
        d["code"] |= code
        if pg["http_status"] == 200:
            d["pages"] += 1
            d["last"] = pg["fetched_at"] if d["last"] is None else max(d["last"], pg["fetched_at"])
    return {t: (d["pages"], d["last"]) for t, d in per.items() if d["pages"] > 0 and not d["code"]}
