"""Per-document XML helpers that run inside Spark tasks.

They use the standard library's expat parser, which reports elements in
document order, resolves entities and reports namespace URIs.  Entity
declarations are refused, so a document cannot expand itself.
"""

from __future__ import annotations

import xml.parsers.expat as expat

_SEP = "\x01"  # between namespace and name; XML text, and so a namespace, cannot contain it


class RefusedDocument(ValueError):
    """Raised for documents that declare entities."""


def _refuse(*_args):
    raise RefusedDocument("entity declarations are not accepted")


def _parser():
    p = expat.ParserCreate(namespace_separator=_SEP)
    p.EntityDeclHandler = _refuse
    p.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    return p


def xml_problem(text: str | None) -> str | None:
    """Why ``text`` is not a well-formed XML document, or None when it is."""
    if text is None:
        return "undecodable"
    if text == "":
        return "empty"
    try:
        _parser().Parse(text, True)
    except (expat.ExpatError, RefusedDocument) as exc:
        return str(exc)
    return None


def _split(name: str):
    if _SEP in name:
        ns, local = name.split(_SEP, 1)
        return ns, local
    return None, name


def shred(text: str, tags=None, children_of=None):
    """Parse one document into element rows.

    Returns a list of tuples ``(node_id, parent_id, depth, ns, tag, attrs,
    text, ancestor_ids, tag_path, owner_id, last_id)`` in document order.  ``attrs`` is a list of
    (local name, value) pairs where a namespaced attribute wins over a plain
    one of the same local name.  ``text`` is the element's own text before its
    first child element, or None when that is empty or only white space; an element
    without children keeps its white space.  ``owner_id`` is the id of the nearest
    enclosing Executable.  ``last_id`` is that of the element's last descendant, so
    everything inside an element has an id from its own to that one.  When
    ``tags`` or ``children_of`` is given, only elements whose local name is in
    ``tags``, or whose parent's local name is in ``children_of``, are returned,
    plus the root, so every parsed document has a row; node ids still count
    every element.  Raises on a malformed document.
    """
    rows = []
    stack = []  # open elements: node id, tag, row or None, nearest Executable from here on
    names = {}  # namespace and local name of every name seen
    data = []  # text since the last tag
    current = None  # row of the element whose own text is being read
    counter = 0
    keep_all = tags is None and children_of is None
    tags = tags or ()
    children_of = children_of or ()

    def split(name):
        found = names[name] = _split(name)
        return found

    def start(name, attrs):
        nonlocal counter, current
        if data:
            if current is not None and (t := "".join(data)).strip():
                current[6] = t
            data.clear()
        node_id = counter
        counter += 1
        ns, tag = names.get(name) or split(name)
        parent_id, parent_tag, parent_row, owner = stack[-1] if stack else (None, None, None, None)
        current = None
        if keep_all or parent_id is None or tag in tags or parent_tag in children_of:
            plain = {}
            spaced = {}
            for k, v in attrs.items():
                a_ns, local = names.get(k) or split(k)
                (spaced if a_ns is not None else plain)[local] = v
            if spaced:
                plain.update(spaced)
            if parent_row is not None:
                ancestors, tag_path = [*parent_row[7], parent_id], f"{parent_row[8]}/{tag}"
            else:
                ancestors, tag_path = [e[0] for e in stack], "/".join(["", *[e[1] for e in stack], tag])
            current = [node_id, parent_id, len(stack), ns, tag, list(plain.items()), None, ancestors, tag_path, owner, node_id]
            rows.append(current)
        stack.append((node_id, tag, current, node_id if tag == "Executable" else owner))

    def end(_name):
        nonlocal current
        if data:
            if current is not None:
                current[6] = "".join(data)
            data.clear()
        current = None
        row = stack.pop()[2]
        if row is not None:
            row[10] = counter - 1

    p = _parser()
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = data.append
    p.buffer_text = True
    p.Parse(text, True)
    return list(map(tuple, rows))
