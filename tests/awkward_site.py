"""A small synthetic site dataset with nulls, duplicates, ties and hot keys that account for a third of all rows."""

import random
from pathlib import Path

import numpy as np

from tests.picture_files import bmp, png
from tests.support import timestamp_at, vector, write_tables

NAN, INF = float("nan"), float("inf")

PRODUCT_IDS = [f"p{i}" for i in range(36)] + ["P1", "p1 ", "é", "\U0001f600", "Ａ"]
IMAGE_IDS = [f"i{i}" for i in range(70)] + ["p2", "p3", "I1", "\U0001f600", "Ａ"]
CATEGORIES = [
    "Home / Seats / Sofa",
    "\tHome\xa0/Seats",
    "home",
    "/x",
    " ",
    "Toys//Balls/",
    "Big\u3000 Tools / Saws",
    "Café",
]
PRICES = [
    "£1,200.00",
    "5",
    "5.",
    ".5",
    " 1e+3\r",
    "-5",
    "inf",
    "0",
    "12£",
    "7",
    "7",
    "7",
    "1d",
    "£nan",
]
LOCATIONS = ["BEX-ON-SEA", " old\xa0 town ,, éSSEX ", ",", "a, b, c", " NA", "o'NEIL's"]
WORDS = [
    "sofa",
    "Sofa",
    "RED",
    "blue",
    "saw",
    "ball",
    "the",
    "the",
    "café",
    "x_1",
    "it's",
    "2×3",
    "\U0001f600",
    "Новый",
]
BAD_VECTORS = [
    None,
    [],
    [1.0],
    vector(NAN),
    vector(None),
    vector(-INF),
    vector(1.0) + [0.0],
]


def write_edge_case_site(folder: Path) -> str:
    rng = random.Random(7)

    def sample_skewed(hot_value, values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(values)

    def inject_edge_case(edge_cases, default, probability=0.05):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_text(max_words):
        return " ".join(rng.choices(WORDS, k=rng.randint(1, max_words)))

    def make_vector():
        quantized = vector(*(rng.randint(-2, 2) / 2 for _ in range(4)))
        return inject_edge_case(
            BAD_VECTORS + [vector()],
            sample_skewed(vector(1.0, -1.0), [quantized]),
            0.15,
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    def make_product(position):
        values = [
            sample_skewed("p0", PRODUCT_IDS),
            make_text(3),
            sample_skewed(CATEGORIES[0], CATEGORIES),
            inject_edge_case(["?!"], make_text(8)),
        ]
        values += [rng.choice(PRICES), rng.choice(LOCATIONS)]
        return (
            position,
            *(
                inject_edge_case([None, "", "N/A", "null"], value, 0.03)
                for value in values
            ),
        )

    def make_request(request_id):
        endpoint = rng.choice(
            [
                "text_search",
                "vector_search",
                "vector_search",
                "similar_images",
                "feature_embedding",
            ]
        )
        query_text = inject_edge_case([None, "", "unheard"], make_text(3), 0.2)
        return (
            request_id,
            timestamp_at(rng.randint(0, 40) * 24),
            inject_edge_case([None], sample_skewed(1, user_ids), 0.2),
            endpoint,
            query_text,
            make_image(),
            make_vector(),
        )

    def make_event(event_id):
        hour = rng.randint(0, 80) * 12
        event_type = rng.choice(
            ["view", "view", "save", "message", "offer", "Save ", None]
        )
        received_at = timestamp_at(hour + rng.choice([0, 0, -1, 24, 24.001, 100]))
        event_time = inject_edge_case([None], timestamp_at(hour))
        user_id = inject_edge_case([None], sample_skewed(1, user_ids))
        return (
            event_id,
            event_time,
            received_at,
            user_id,
            inject_edge_case([None, "gone"], sample_skewed("p0", PRODUCT_IDS)),
            event_type,
        )

    def make_image():
        pixels = np.random.default_rng(rng.randrange(6)).integers(
            0, 256, (rng.randint(1, 9), rng.randint(1, 9), 3), dtype=np.uint8
        )
        return inject_edge_case(
            [None, b"", b"no picture", png(pixels)[:-5]],
            rng.choice([png, bmp])(pixels),
            0.15,
        )

    def make_score_record(record_id):
        scores = inject_edge_case(
            [None, [], [NAN, 1.0], [None, 1.0], [900.0, 899.0, -900.0], [2.0]],
            [rng.randint(0, 2) / 2 for _ in range(3)],
            0.1,
        )
        run_id = sample_skewed("run a/1", ["run a/1", "b", "c=d"])
        split = rng.choice(["train", "train", "train", "val", "test"])
        epoch = rng.randint(1, 2)
        batch_no = rng.randint(0, 22)
        label = inject_edge_case([None, -1, 3], rng.randint(0, 2))
        return (
            record_id,
            run_id,
            epoch,
            split,
            batch_no,
            None,
            label,
            scores,
            timestamp_at(record_id),
        )

    user_ids = list(range(2, 40)) + [5_000_000_000]
    file_names = [f"{image_id}.jpg" for image_id in IMAGE_IDS[5:]]
    file_names += [
        "i1.JPG",
        "i2.png",
        "i6.png",
        ".i3.jpg",
        "_a.gif",
        "i4",
        "a.b.tiff",
        "x.",
        ".png",
    ]
    csv_log = (
        "Epoch,Training Loss,Validation Loss\n1,1.0000,0.5000\n2,nan,0.5000\n1,2.0000,0.5000\n"
        "3,1.0000,nan\n4,1.0000,0.1000\r\n5,1.0,0.1"
    )
    verbose_log = "Epoch 007, Avg Train Loss: 1.0000, Train Accuracy: nan, Validation Loss: 12.3456, Validation Accuracy: 0.2500"
    return write_tables(
        folder,
        products=[
            make_product(position)
            for position in rng.sample(range(-(2**40), 2**40), 130)
        ],
        product_images=[
            (
                position,
                inject_edge_case([None], sample_skewed("p2", IMAGE_IDS)),
                inject_edge_case([None, "gone"], sample_skewed("p0", PRODUCT_IDS)),
            )
            for position in rng.sample(range(10_000), 260)
        ],
        image_files=[
            (name, timestamp_at(rng.randint(0, 2)), make_image()) for name in file_names
        ],
        image_embeddings=[
            (
                position,
                rng.choice(["{}", "('{}',)"]).format(
                    sample_skewed("i9", IMAGE_IDS + ["stray"])
                ),
                make_vector(),
            )
            for position in rng.sample(range(10_000), 260)
        ],
        model_weights=[
            (
                f"{layer}.{unit}",
                layer,
                unit,
                rng.random(),
                [rng.randint(-4, 4) / 4 for _ in range(num_inputs)],
            )
            for layer, num_units, num_inputs in (
                ("features", 1000, 48),
                ("head", 13, 1000),
            )
            for unit in range(num_units)
        ],
        data_files=[
            ("runs/one/metrics.txt", "metrics_log", timestamp_at(0), csv_log),
            ("metrics.txt", "metrics_log", timestamp_at(0), verbose_log),
            (
                "runs/diverged/metrics.txt",
                "metrics_log",
                timestamp_at(0),
                "1,nan,nan\n1234567890,1.0000,1.0000\n",
            ),
            ("runs/empty/metrics.txt", "metrics_log", timestamp_at(0), ""),
        ],
        training_scores=add_duplicates(
            [make_score_record(record_id) for record_id in range(900)]
        ),
        search_requests=add_duplicates(
            [make_request(request_id) for request_id in range(60)]
        ),
        search_impressions=add_duplicates(
            [
                (
                    request_id,
                    slot,
                    sample_skewed("p0", PRODUCT_IDS + ["gone"]),
                    rng.choice([True, False, False, False, None]),
                )
                for request_id in range(64)
                for slot in rng.sample(range(1, 12), rng.randint(0, 8))
            ]
        ),
        interactions=add_duplicates([make_event(event_id) for event_id in range(600)]),
    )
