"""Licence scan: places of notices against plain search, and expressions against hand-worked values."""

from __future__ import annotations

import pytest

from courierlens.llm import licences


def test_notices_and_tags(documents):
    rows = licences.scan(
        documents(
            [
                (1, "Released UNDER the MIT-License, under the mit license."),
                (2, "Apache License, Version 2.0 or the GNU General Public License"),
                (3, "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR MIT) AND BSD-3-Clause\nnext line"),
                (4, None), (5, ""), (6, "under the mit"), (7, "cc by nc " * 50_000), (7, "x"), (None, "cc by nc"),
            ]
        )
    ).collect()
    by_id = {r.doc_id: r for r in rows if r.doc_id not in (7, None)}
    assert len(rows) == 9
    assert by_id[1][1:7] == (9, 2, 1, 5, "mit", "mit")
    assert by_id[2][1:7] == (11, 1, 0, 0, "apache-2", "apache-2,gpl")
    assert by_id[2].score == pytest.approx(0.2)
    assert by_id[3].labels == "bsd-3-clause,gpl-2.0-only,mit" and by_id[3].score == pytest.approx(0.2)
    assert by_id[4][1:] == by_id[5][1:] == (0, 0, None, None, "", "", 0.0)
    assert by_id[6].n_places == 0
    long = next(r for r in rows if r.doc_id == 7 and r.n_words > 1)
    assert long.n_places == 50_000 and long.last_word == 149_997


def test_empty_table(documents):
    assert licences.scan(documents([])).collect() == []


@pytest.mark.parametrize(
    ("text", "value"),
    [("MIT or GPL-3.0", 0.2), ("MIT and GPL-3.0", 0.8), ("MIT or GPL-3.0 and AGPL-3.0", 0.2), ("(MIT or GPL-3.0) and AGPL-3.0", 0.9),
     ("GPL-2.0 with classpath-exception", 0.6), ("MIT for this file", 0.2), ("(MIT or", 0.2), ("", 0.0), (") and", 0.0)],
)
def test_expressions(text, value):
    assert licences.evaluate(licences.expression_tokens(text)) == pytest.approx(value)
