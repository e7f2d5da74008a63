"""Small distance matrices with hand-checked dendrograms.

NINE_POINTS is a nine-point matrix with many tied distances (100 appears 16
times); SEVEN_POINTS is a seven-point matrix without ties on the single-link
path. Both list the upper triangle as (src, dst, dist).
"""

NINE_POINTS_ROWS = [
    # distance from point i to points i+1..9, one row per i
    (1, [60, 100, 50, 50, 100, 50, 100, 40]),
    (2, [75.12195122, 100, 100, 66.66666667, 60, 100, 60]),
    (3, [100, 100, 90.24390244, 100, 100, 95.12195122]),
    (4, [50, 100, 100, 100, 90]),
    (5, [83.33333333, 100, 50, 90]),
    (6, [85.71428571, 83.33333333, 90]),
    (7, [100, 20]),
    (8, [100]),
]

SEVEN_POINTS_ROWS = [
    (1, [2, 6, 50, 50, 50, 50]),
    (2, [50, 50, 8, 11, 50]),
    (3, [4, 50, 50, 50]),
    (4, [50, 50, 12]),
    (5, [50, 50]),
    (6, [10]),
]


def expand(rows):
    out = []
    for i, dists in rows:
        for off, d in enumerate(dists, start=1):
            out.append((i, i + off, float(d)))
    return out


NINE_POINTS = expand(NINE_POINTS_ROWS)
SEVEN_POINTS = expand(SEVEN_POINTS_ROWS)

# Expected merges as (cluster_id, left_id, right_id, height).
NINE_EXPECTED = {
    "single": [(10, 7, 9, 20), (11, 1, 10, 40), (12, 4, 11, 50), (13, 5, 12, 50), (14, 8, 13, 50),
               (15, 2, 14, 60), (16, 6, 15, 66.666667), (17, 3, 16, 75.121951)],
    "complete": [(10, 7, 9, 20), (11, 1, 4, 50), (12, 5, 11, 50), (13, 2, 10, 60), (14, 6, 8, 83.333333),
                 (15, 12, 13, 100), (16, 3, 15, 100), (17, 14, 16, 100)],
    "average": [(10, 7, 9, 20), (11, 1, 10, 45), (12, 4, 5, 50), (13, 2, 11, 60), (14, 8, 12, 75),
                (15, 6, 13, 85.595238), (16, 14, 15, 89.777778), (17, 3, 16, 95.060976)],
    "farthest": [(10, 1, 3, 100), (11, 6, 10, 100), (12, 8, 11, 100), (13, 2, 4, 100), (14, 5, 13, 100),
                 (15, 12, 14, 100), (16, 7, 15, 100), (17, 9, 16, 100)],
}

SEVEN_EXPECTED = {
    "single": [(8, 1, 2, 2), (9, 3, 4, 4), (10, 8, 9, 6), (11, 5, 10, 8), (12, 6, 7, 10), (13, 11, 12, 11)],
    "complete": [(8, 1, 2, 2), (9, 3, 4, 4), (10, 6, 7, 10), (11, 8, 9, 50), (12, 5, 11, 50), (13, 10, 12, 50)],
    "average": [(8, 1, 2, 2), (9, 3, 4, 4), (10, 6, 7, 10), (11, 5, 8, 29), (12, 9, 10, 40.5),
                (13, 11, 12, 43.083333)],
    "farthest": [(8, 1, 4, 50), (9, 5, 8, 50), (10, 6, 9, 50), (11, 7, 10, 50), (12, 2, 3, 50), (13, 11, 12, 50)],
}
