"""A sequential, one-request-at-a-time model of the document store.

It applies the request log with plain dictionaries, exactly as the rules
read, and serves as the brute-force reference for the set-wise Spark jobs.
"""

from __future__ import annotations

import json


def parse_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def load_snapshot(rows):
    store = {}
    for index, dtype, doc_id, version, source in rows:
        store[(index, dtype, doc_id)] = {"version": version, "source": parse_object(source)}
    return store


def apply_log(snapshot_rows, request_rows):
    """Return (store, actions); store maps key -> (version, object)."""
    docs = load_snapshot(snapshot_rows)
    present = {k: True for k in docs}
    version = {k: v["version"] for k, v in docs.items()}
    content = {k: v["source"] for k, v in docs.items()}
    actions = []
    for seq, op, index, dtype, doc_id, source in sorted(request_rows, key=lambda r: r[0]):
        key = (index, dtype, doc_id)
        was = present.get(key, False)
        obj = parse_object(source) if op != "delete" else None
        status = None
        if op == "index" and obj is not None:
            content[key] = dict(obj)
            present[key] = True
            status = "updated" if was else "created"
        elif op == "update" and obj is not None and was:
            merged = dict(content[key])
            for field, value in obj.items():
                if value is not None:
                    merged[field] = value
            content[key] = merged
            status = "updated"
        elif op == "delete":
            present[key] = False
            content.pop(key, None)
            status = "deleted" if was else "not_found"
        if status is None:
            actions.append((seq, op, key, "failed", None))
            continue
        version[key] = version.get(key, 0) + 1
        actions.append((seq, op, key, status, version[key]))
    store = {k: (version[k], content[k]) for k, p in present.items() if p}
    return store, actions
