"""Small hand-built maps, places and results with every edge case the jobs must get right."""

from decimal import Decimal

from tests.conftest import box, multipolygon, polygon

# old map: A and B touch at x=100; C has a hole and an island; C's shell runs clockwise
OLD = [
    (1, "A", polygon(box(0, 0, 100, 100))),
    (2, "B", polygon(box(100, 0, 200, 100))),
    (3, "C", multipolygon(
        [list(reversed(box(200, 0, 300, 100))), box(240, 40, 260, 60)],
        [box(400, 0, 420, 20)],
    )),
]
# new map: slivers, an exact 1% overlap, a triangle on C's island, a district touching only by edge
NEW = [
    (11, "A", polygon(box(0, 0, 100.5, 100))),
    (12, "X", polygon(box(100.5, 0, 150, 100))),
    (13, "Y", polygon(box(150, 0, 201, 100))),
    (14, "Z", polygon(box(201, 0, 300, 100))),
    (15, "W", polygon([[400, 0], [420, 0], [400, 20], [400, 0]])),
    (16, "T", polygon(box(0, 100, 100, 150))),
]
PLACES = [
    (1, 50.0, 50.0, " a "),
    (2, 130.0, 50.0, "A"),
    (3, 160.0, 50.0, "A"),
    (4, 100.0, 50.0, "A"),       # on the shared A/B border
    (5, 250.0, 50.0, "C"),       # in C's hole
    (6, 405.0, 5.0, "C"),        # on C's island
    (7, 500.0, 500.0, "B"),      # off the map
    (8, 20.0, 20.0, None),
    (9, 220.0, 40.0, "Nowhere"),  # level with the hole's bottom edge
    (10, 410.0, 10.0, "B"),      # on W's slanted edge
]
EXPECTED_LOCATION = {
    1: ("A", "A"), 2: ("B", "X"), 3: ("B", "Y"), 4: (None, "A"), 5: (None, "Z"),
    6: ("C", "W"), 7: (None, None), 8: ("A", "A"), 9: ("C", "Z"), 10: ("C", None),
}

RESULTS = [
    ("General", "A", "Ann", "P", "Advance Voting", 6000, "Valid"),
    ("General", "A", "Ann", "P", "Final Day", 4011, "Valid"),
    ("General", "A", "Bob", "Q", "Vote by MAIL", 9989, "Valid"),
    ("General", "A", None, None, "Final Day", 40, "Rejected"),
    ("General", "X", "Cy", "P", "Final Day", 500, "Valid"),
    ("General", "X", "Di", "Q", "advance by mail", 500, "Valid"),
    ("General", "X", None, None, "Final Day", 250, "Valid"),
    ("General", " y ", "Ed", None, "Final Day", 10000, "Valid"),
    ("By-election", "A", "Bob", "Q", "Final Day", 9999, "Valid"),
]

D = Decimal
