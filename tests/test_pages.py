"""Readings from stored pages agree with a plain HTML parser reading the same pages."""

import json
from html.parser import HTMLParser

import pytest

from lakehop.plans import pages
from lakehop.plans.inputs import Inputs


class FirstById(HTMLParser):
    """Text of the first element with each wanted id, nested tags included."""

    def __init__(self, ids):
        super().__init__(convert_charrefs=True)
        self.ids, self.found, self.open = set(ids), {}, []

    def handle_starttag(self, tag, attrs):
        for entry in self.open:
            entry[1] += 1 if entry[0] == tag else 0
        element_id = dict(attrs).get("id")
        if element_id in self.ids and element_id not in self.found:
            self.found[element_id] = []
            self.open.append([tag, 0, element_id])

    def handle_endtag(self, tag):
        for entry in list(self.open):
            if entry[0] == tag:
                if entry[1] == 0:
                    self.open.remove(entry)
                else:
                    entry[1] -= 1

    def handle_data(self, data):
        for _, _, element_id in self.open:
            self.found[element_id].append(data)


def expected_fields(row):
    out = {"page_id": row["page_id"], "status": row["status"], "location": row["city"].strip().title()}
    parser = FirstById(pages.READING_IDS.values())
    if row["html"] is not None:
        parser.feed(row["html"])
    for name, element_id in pages.READING_IDS.items():
        text = parser.found.get(element_id)
        out[name] = None if text is None else "".join(text).strip()
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_html_fields_match_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = Inputs(spark, data_dir).table("weather_pages").dropDuplicates(["page_id"]).collect()
    expected = {r["page_id"]: expected_fields(r) for r in raw}
    got = {r["page_id"]: r.asDict() for r in pages.html_fields(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for page_id, want in expected.items():
        have = {k: got[page_id][k] for k in want}
        assert have == want, page_id


def test_scrape_messages_match_parser(spark, sf001):
    raw = Inputs(spark, sf001).table("weather_pages").dropDuplicates(["page_id"]).collect()
    expected = {}
    for r in raw:
        f = expected_fields(r)
        if r["status"] == 200 and all(f[n] is not None for n in pages.READING_IDS):
            expected[r["page_id"]] = {"data": {k: f[k] for k in ["location", *pages.READING_IDS]}}
    got = {r["page_id"]: (r["topic"], r["key"], json.loads(bytes(r["value"]).decode("utf-8")))
           for r in pages.weather_scrape_messages(spark, sf001).collect()}
    assert set(got) == set(expected)
    for page_id, doc in expected.items():
        assert got[page_id] == ("weather_prd_v1", None, doc)
