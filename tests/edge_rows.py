"""Small hand-made raw tables with dirty rows (all rows made up for the tests)."""

import datetime as dt

T0 = dt.datetime(2014, 3, 1, tzinfo=dt.timezone.utc)

# Review lines: leading zeros, numeric ids, string and bad ratings, dirty lines.
REVIEW_VALUES = [
    '{"asin":"0000000001","overall":5.0}',
    '{"asin":"B","overall":5}',
    '{"asin":"B","overall":"4.0"}',
    '{"asin":"B"}',
    '{"asin":"B","overall":"bad"}',
    '{"asin":"C","overall":5}',
    '{"asin":"D","overall":5}',
    '{"asin":"E","overall":null}',
    '{"asin":"E","overall":"NaN"}',
    '{"asin":12,"overall":1}',
    '{"overall":5}',
    "{'asin':'B','overall':1}",
    '[{"asin":"B","overall":1}]',
    '{"asin":"B","overall":',
    'null',
    '',
]

# Catalogue lines: missing lists, null elements, wrong types, repeated keys.
CATALOG_VALUES = [
    '{"asin":"A","title":"Alpha","imUrl":"a.jpg","related":{"also_bought":["D","B"],"also_viewed":["B","X"],"other":["Z"]}}',
    '{"asin":"B","title":"Bob\'s &amp; Co","image":["b1.jpg","b2.jpg"],"related":{"also_viewed":["C","A"]}}',
    '{"asin":"C","related":{}}',
    '{"asin":"D","title":"Delta","image":[]}',
    '{"asin":"E","title":"Echo","related":{"also_bought":["A",null]}}',
    '{"asin":"F","title":"Caf\\u00e9","related":{"also_bought":"A"}}',
    '{"asin":"G","title":"G2","related":{"also_bought":["C"]}}',
    '{"asin":"G","title":"G1","related":{"also_bought":["B"]}}',
    '{"title":"no key"}',
]


def review_lines(spark, values=REVIEW_VALUES):
    rows = [("reviews/2014-03-01/a.json", i + 1, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file string, line_no bigint, ingested_at timestamp, value string")


def catalog_lines(spark, values=CATALOG_VALUES):
    rows = [("catalog/a.json", i + 1, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file string, line_no bigint, dumped_at timestamp, value string")
