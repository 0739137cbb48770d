"""Per-file JSON helper for job manifests, run inside Spark tasks."""

from __future__ import annotations

import json


def _clean(text: str) -> str:
    """JSON may escape half a surrogate pair, which no text can hold; it becomes a question mark."""
    return text.encode("utf-8", "replace").decode("utf-8")


def _text_or_none(v):
    return _clean(v) if isinstance(v, str) else None


def _dependency_list(v):
    if v is None:
        return []
    if isinstance(v, str):
        return [_clean(v)]
    if isinstance(v, list):
        return [_clean(x) if isinstance(x, str) else (None if x is None else json.dumps(x)) for x in v]
    return [json.dumps(v)]


def manifest_entries(text: str | None):
    """Entries of one manifest: (job_name, package_name, depends_on, source) tuples.

    Returns None when the text does not hold a JSON object.  A
    key repeated within the object keeps its last value, as ``json.loads`` does.
    ``depends_on`` is always a list: [] for null or absent, [s] for a string.
    """
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):  # no JSON, or nested too deeply
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for job, spec in obj.items():
        spec = spec if isinstance(spec, dict) else {}
        out.append((_clean(job), _text_or_none(spec.get("package_name")),
                    _dependency_list(spec.get("depends_on")), _text_or_none(spec.get("source"))))
    return out


def is_json_object(text: str | None) -> bool:
    """True when ``text`` parses as a JSON object."""
    if text is None:
        return False
    try:
        return isinstance(json.loads(text), dict)
    except (ValueError, RecursionError):
        return False
