"""Round trips and derived outputs agree with the tables they come from."""

import ast
import json

import pytest
from shelfwise import tables
from shelfwise.sources.literals import literal_to_json


def keyed(rows, key="asin"):
    return {r[key]: r for r in rows}


@pytest.mark.parametrize("line,expected", [
    ("{'asin': 'A', 'title': 'caf\\xe9'}", {"asin": "A", "title": "café"}),
    ("{'asin': u'B', 'title': None, 'n': (1, 2)}", {"asin": "B", "title": None, "n": [1, 2]}),
    ("{'asin': 'C', 'title': str(1)}", None),
    ("{'asin': 'D', 'title': null}", None),
    ("None", None),
    ("{'asin': 'E', 'title': 'trunc", None),
])
def test_literal_conversion(line, expected):
    text, reason = literal_to_json(line)
    assert (json.loads(text) if text else None) == expected
    assert (reason is None) == (expected is not None)
