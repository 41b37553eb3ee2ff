"""Hand-written graph, questions and dump page with their expected answers.

The graph holds three classic examples of this reasoning (a tortoise walks because it
is a reptile, a cat scratches because a Birman does, the Eiffel Tower is in France
because it is in Paris) and the edge cases of the answer rules.
"""

import pytest

from noema.operators import inference as inf
from noema.operators import parsing
from noema.sources import dumps

NODES = [
    (1, "tortue"), (2, "reptile"), (3, "animal"), (4, "marcher"), (5, "chat"), (6, "sacré de birmanie"),
    (7, "siamois"), (8, "griffer"), (9, "Tour Eiffel"), (10, "Paris"), (11, "France"), (12, "hass"),
    (13, "avocat>14"), (14, "fruit"), (15, "noyau"), (16, "aliment"), (17, "voiture"), (18, "moteur"),
    (19, "piston"), (20, "voler"), (21, "ronronner"), (22, "nager"),
]

EDGES = [
    (1, 1, 3, 6, 90), (2, 1, 2, 6, 80), (3, 2, 4, 24, 40), (4, 2, 20, 24, -20), (5, 1, 22, 24, 60),
    (6, 5, 7, 8, 60), (7, 5, 6, 8, 60), (8, 6, 8, 24, 30), (9, 6, 21, 24, 10), (10, 7, 21, 24, 70),
    (11, 11, 10, 28, 100), (12, 10, 9, 28, 100), (13, 12, 16, 6, 50), (14, 12, 13, 6, 40),
    (15, 13, 15, 9, 30), (16, 17, 18, 9, 90), (17, 18, 19, 9, 50), (18, 17, 19, 9, 20), (19, 17, 999, 9, 95),
]

# qid, term_a, relation, term_b, mode, then expected status, proof, via_label, via_rank.
QUESTIONS = [
    (1, "tortue", "r_agent-1", "marcher", 1, "yes", "two_hop", "reptile", 2),
    (2, "chat", "r_agent-1", "griffer", 2, "yes", "two_hop", "sacré de birmanie", 1),
    (3, "France", "r_lieu-1", "Tour Eiffel", 3, "yes", "two_hop", "Paris", 1),
    (4, "Tour Eiffel", "r_lieu", "France", 3, "invalid_relation", None, None, None),
    (5, "tortue", "r_anto", "animal", 1, "yes", "direct", "animal", 1),
    (6, "voiture", "r_has_part", "piston", 3, "yes", "two_hop", "moteur", 1),
    (7, "voiture", "r_has_part", "moteur", 3, "yes", "direct", "moteur", 1),
    (8, "chat", "r_agent-1", "ronronner", 2, "yes", "two_hop", "sacré de birmanie", 1),
    (9, "hass", "r_has_part", "noyau", 1, "yes", "two_hop", "avocat>(fruit)", 2),
    (10, "tortue", "r_agent-1", "voler", 1, "yes", "two_hop", "reptile", 2),
    (11, "tortue", "r_agent-1", "nager", 1, "no", None, None, None),
    (12, "licorne", "r_isa", "animal", 1, "unknown_term", None, None, None),
    (13, "tortue", "r_agent-1", "licorne", 1, "no", None, None, None),
    (14, "piston", "r_has_part", "voiture", 3, "no", None, None, None),
    (15, "tortue", "r_isa", "animal", 4, "invalid_mode", None, None, None),
    (16, "tortue", "r_agent-1", "Marcher", 1, "no", None, None, None),
]


def by_qid(df):
    return {r["qid"]: r for r in df.collect()}


# A dump page as the front end returns it (made up for the test), with the dirty cases
# the parser must survive: entities, a sense name, the string 'null', a record with too
# many fields, an unreadable id, an edge without weight, and a second code block.
PAGE = """<html><body><p>ignored</p><CODE><def>Une définition.<br/></def>
// noeuds : e;eid;'name';type;w;'formated name'

e;1;'tortue';1;500
e;2;'reptile';1;300
e;30;'animal d'élevage';1;50
e;31;'animal>32';1;60;'animal>zoologie'
e;32;'zoologie';1;70
e;33;'faune &amp; flore';1;10
e;34;'null';1;5
e;35;'trop';1;5;'de';champs
e;x;'id illisible';1;5

// types : rt;rtid;'trname'
rt;6;'r_isa'

// sortantes : r;rid;node1;node2;type;w

r;2;1;2;6;80
r;40;1;31;6;70
r;41;1;30;6;-5
r;42;1;33;6
r;43;1;32;6;10;extra
// END
</CODE><code>e;99;'second block';1;1</code></body></html>"""


def test_golden_page(spark):
    import datetime as dt

    pages = spark.createDataFrame(
        [
            (1, "tortue", 6, "out", dt.datetime(2026, 3, 1), 200, "utf-8", bytearray(PAGE.encode("utf-8"))),
            (2, "licorne", 6, "out", dt.datetime(2026, 3, 1), 200, None, bytearray(b"<html><body>introuvable</body></html>")),
            (3, "vide", 6, "out", dt.datetime(2026, 3, 1), 200, "utf-8", bytearray(b"<code></code>")),
        ],
        "page_id BIGINT, term STRING, rel_id INT, direction STRING, fetched_at TIMESTAMP, http_status INT, charset STRING, body BINARY",
    )
    payloads = dumps.extract_payload(dumps.scan_dumps(pages))
    nodes = {r["eid"]: r["name"] for r in parsing.parse_nodes(parsing.node_lines(payloads)).collect()}
    assert nodes == {1: "tortue", 2: "reptile", 30: "animal d'élevage", 31: "animal>32", 32: "zoologie",
                     33: "faune & flore", 34: "null"}
    edges = {r["rid"]: r["w"] for r in parsing.parse_edges(parsing.edge_lines(payloads)).collect()}
    assert edges == {2: 80, 40: 70, 41: -5, 42: None}
    missing = [r["term"] for r in parsing.find_missing_terms(pages).collect()]
    assert missing == ["licorne"]
