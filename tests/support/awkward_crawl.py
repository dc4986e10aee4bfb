"""Generate a small, randomized crawl dataset of edge cases.

All data is synthetic, including the intentionally malformed HTML, JSON and CSV.
Values are sampled from small pools, so nulls, ties and duplicate keys are common.
"""

import csv
import io
from random import Random

from forecourt.schema import RECORD_COLUMNS
from tests.support import builders as build
from tests.support.builders import BASE_URL, FEED_URL, make_search_url, at, fetch, slug

NBSP = "\N{NO-BREAK SPACE}"
IDS = [f"ad{n}" for n in range(60)]
EDGE_CASE_IDS = [None, "", "None", "nan", "null", "AD1", "ad1 "]
MAKES = ["Alva", "ALVA", "Alva ", "Ör & Sön/X", "Zed", "", None]
MODELS = ["One", "ONE", "Onë", "T 2", "T-2", "074", "Old", "", None]
NUMBERS = [
    "100",
    "100.0",
    "400",
    "0",
    "1,040 kg",
    "2,150 cc",
    "007",
    " 5",
    "5\n",
    "1234567890",
    "",
    None,
]
DATES = [
    "1990-07-01",
    "07/1990",
    "1990-02-30",
    "13/1990",
    "0000-01-01",
    "1500-02-28",
    "1990",
    None,
]
TEXTS = [
    "plain",
    'a,"b"',
    "x\r\ny",
    "x\ny",
    " pad ",
    "back\\",
    '\\"',
    "é😀",
    "None",
    "nan",
    "",
    None,
]
OPTIONS = [
    repr(
        {
            "extras": [
                {"id": "Driver's seat"},
                {"id": "It's 10\", None"},
                {"id": 5},
                "x",
                None,
            ]
        }
    ),
    repr(
        {
            "Extras": f"Roof{NBSP}rack\n\\x\U000e0041",
            "n": 1.5,
            "on": True,
            "e": "",
            "o": {"id": "x"},
        }
    ),
    repr({"extras": [{"id": ""}, {"name": "x"}, [{"id": "deep"}]], "none": None}),
    "{'extras': [{'id': 'cut o",
    "{'a': 'b'} trailing",
    "['a']",
    "{}",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "taxonomy": _random_taxonomy(rng),
        "search_pages": _shuffled_fetch_log(rng, _random_search_fetches(rng)),
        "detail_pages": _shuffled_fetch_log(rng, _random_detail_fetches(rng)),
        "listings": _with_duplicates(rng, [_random_listing(rng) for _ in range(260)]),
        "staged_records": _with_duplicates(
            rng, [_random_staged_record(rng, n) for n in range(400)]
        ),
        "staged_files": _random_file_rows(
            rng, [_random_staged_csv(rng) for _ in range(40)]
        ),
        "overflow_files": _random_file_rows(
            rng, [_random_overflow_csv(rng) for _ in range(12)]
        ),
        "offers": _with_duplicates(rng, [_random_offer(rng, n) for n in range(3000)]),
    }


def _sample_fields(rng: Random, **pools: list) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_taxonomy(rng: Random) -> list[dict]:
    settings = ["No", "All", "1985", "0999", "all", "1975.0", "1985\n", "١٩٨٥", None]
    noise_rows = [
        tuple(map(rng.choice, (MAKES, MODELS[:2] + MODELS[3:], settings)))
        for _ in range(60)
    ]
    override_rows = [
        ("Alva", "One", "All"),
        ("Alva", "T 2", "1991"),
        ("Alva", "T-2", "1992"),
    ]
    override_rows += [
        ("Alva", "Old", "1938"),
        ("Ör & Sön/X", "074", "1991"),
        ("Zed", "Gone", "All"),
    ]
    rows = build.sheet(*noise_rows, *override_rows)
    for row_number in ("0", "007", "12666", "12667", "9" * 30):
        rows.append(
            rows[-1]
            | {
                "sheet_row": row_number,
                "model_name": "Edge",
                "scrape_setting": f"19{len(rows)}",
            }
        )
    return rows


def _shuffled_fetch_log(rng: Random, fetches: list[dict]) -> list[dict]:
    for record in fetches:
        record["fetched_at"] = at(
            86_400 * record["run_id"]
            + 30 * rng.randint(-40, 40)
            + rng.choice([0, 0, 1e-6])
        )
        record["attempts"] = rng.choice([1, 1, 3])
        if rng.random() < 0.12:
            record |= _sample_fields(
                rng,
                http_status=[None, 200, 403, 404, 429, 500],
                html=[record["html"], "", None],
            )
    return build.fetch_log(*rng.sample(fetches, len(fetches)))


def _random_card(rng: Random) -> str:
    guid = rng.choice(IDS)
    quote = rng.choice("\"'")
    values = _sample_fields(
        rng,
        guid=[guid] * 8 + ["", None],
        make=["alva", "&Ouml;r &amp; S", "None", "a>b", None],
        model=["one", "", "nan", None],
        price=NUMBERS,
        mileage=["0", "100", None],
    )
    attributes = [
        f"DATA-{name} = {quote}{text}{quote}"
        for name, text in values.items()
        if text is not None
    ]
    link_guid = rng.choice([guid] * 5 + [rng.choice(IDS)])
    child_elements = _sample_fields(
        rng,
        decoy=[
            "",
            '<a class="ListItem_title__ndA4s_badge" href="/x">x</a>',
            "<div><p><b>open</div></i>",
        ],
        promotion=[""] * 5
        + ["<article><h2>Promotion</h2></article>", "<!-- <article> -->"],
        link=[f'<A href=/offers/{link_guid} class="a\tListItem_title__ndA4s">x</A>'] * 9
        + ["<a class=ListItem_title__ndA4s></a>"],
        title=[
            "<h2>&nbsp;A <!-- -->b <span>&lt;c&gt;</span>\n</h2>",
            "<h2></h2>",
            "<h2>None</h2>",
            "",
        ],
        power=[
            f'<span data-testid="VehicleDetails-speedometer">{text}</span>'
            for text in (
                "<span></span>90&nbsp;kW<br>(122hp) 1 kW (2 hp)",
                "- kW (- hp)",
                "9 KW (1 hp)",
            )
        ],
    )
    attributes = rng.sample(attributes, len(attributes))
    return (
        f"<Article {' '.join(attributes)}>{''.join(child_elements.values())}</ARTICLE >"
    )


def _random_search_fetches(rng: Random) -> list[dict]:
    def build_page(hit_count: object) -> str:
        cards = [_random_card(rng) for _ in range(rng.choice([0, 3, 3, 4, 5, 5, 6, 6]))]
        cards.append(
            "<script>let slot = '<article data-guid=\"slot\"></article>';</script>"
        )
        pagination_labels = rng.choice(
            [
                [],
                ["0"],
                ["1", "02", "99+", " 9", "9\n"],
                ["1", "<b>3</b>"],
                ["3", "10"],
                ["2"],
            ]
        )
        return build.search_page(hit_count, cards, pagination_labels)

    models = [
        ("alva", "one", 2024),
        ("alva", "t-2", 1991),
        ("alva", "t-2", 1992),
        ("alva", "old", 1938),
    ]
    models += [
        (slug("ör & sön/x"), "074", 1991),
        ("zed", "gone", 2024),
        ("alva", "one", 1999),
    ]
    facets = [
        (),
        (1990,),
        (1991,),
        (1990, "coupe"),
        (1990, "coupe", "A"),
        (1990, "coupe", "S"),
    ]
    hit_counts = [0, 3, 400, "100,001", " 7", f"7{NBSP}x", "1234567890"] + [
        401,
        "100,000",
        "<b>1,2</b>00",
    ] * 3
    searches = [(FEED_URL, False)] + [
        (make_search_url(*model, *facet), True) for model in models for facet in facets
    ]
    fetches = []
    for run_id in range(1, 6):
        for url, is_probed in searches:
            suffixes = [""] * rng.choice([0, 1, 1, 1, 2]) * is_probed
            suffixes += [
                f"&page={n}"
                for n in ("0", "01", 1, 1, 2, 2, 3, 5)
                if rng.random() < 0.65
            ]
            fetches += [
                fetch(url + suffix, build_page(rng.choice(hit_counts)), run_id=run_id)
                for suffix in suffixes
            ]
    return fetches


def _random_detail_page(rng: Random, guid: str) -> str:
    edge_case_values = [
        0,
        0.0,
        False,
        True,
        "0",
        "",
        "None",
        "null",
        "nan",
        None,
        {},
        [1],
    ]
    features = [
        {"id": name}
        for name in ("ABS", "Roof rack", '10" screen')
        if rng.random() < 0.85
    ]
    vehicle = _sample_fields(
        rng,
        make=["Alva", "Zed", *edge_case_values],
        model=["One", "", "null", None, 0],
        modelVersionInput=["GT", None, 0],
        mileageInKmRaw=[100, 1.5, *edge_case_values],
        rawPowerInKw=[90, 91, 0],
        gears=[4, *edge_case_values],
        hadAccident=[True, False, None],
        rawData=[{"a": 1}, "x", *edge_case_values],
        equipment=[
            {
                "extras": [*features, {"id": ""}, {"id": 1}, 2],
                "safety": features[:1],
                "note": "x",
            }
        ]
        * 4
        + [{}, None, 0],
    )
    listing_details = _sample_fields(
        rng,
        id=[guid] * 30 + rng.sample(IDS, 4) + EDGE_CASE_IDS + [7],
        description=[
            "<b>A</b><br/>B &amp;amp; C",
            "a < b &c<!-- x -->\n<p> </p>d <e",
            "<br>",
            "None",
            "",
            5,
            None,
        ],
        images=[["a.jpg", "b.jpg"], [], [None, "b.jpg"], {"0": "a.jpg"}, "abc"],
        prices=[{"public": {"priceRaw": price}} for price in (100, "100", 0)]
        + [None, {"public": []}],
        vehicle=[vehicle] * 8 + [None, "car"],
        seller=[
            {"id": 7, "isDealer": False, "phones": [{"callTo": "+9990001"}]},
            {"phones": ["x"]},
        ],
    )
    labels = [
        "Type",
        "type",
        "Gears",
        " Body<i>&nbsp;</i>",
        "gears",
        "price",
        "engine",
        "source",
        "options",
        "record_id",
        "",
    ]
    values = ["Used", "<p> a <b>b</b>&nbsp;", "", "None", "nan", "0", "x<!-- <dd> -->y"]
    sections = [
        build.section(
            name,
            [
                (rng.choice(labels), rng.choice(values))
                for _ in range(rng.randint(0, 5))
            ],
        )
        for name in rng.choices(
            ["basic-details", "color", "equipment", "seller-notes", "other"], k=5
        )
    ]
    page = build.detail_page(rng.choice([listing_details] * 20 + [None, []]), *sections)
    preview = build.data_script(
        '{"props": {"pageProps": {"listingDetails": {"id": "preview"}}}}'
    )
    malformed_pages = [
        page[:-40],
        page + build.data_script("{} x"),
        page + build.data_script("[NaN]"),
        "<h1>Wait</h1>",
    ]
    equivalent_pages = [
        preview + page,
        f"{page}<!-- {preview} -->",
        page + preview.replace("application/json", "text/plain"),
    ]
    return rng.choice(
        [page] * 12
        + [page.replace("<dl>", "<dl><dt>Seats</dt>", 1)]
        + equivalent_pages
        + malformed_pages
    )


def _random_detail_fetches(rng: Random) -> list[dict]:
    return [
        fetch(
            f"{BASE_URL}/offers/{guid}", _random_detail_page(rng, guid), run_id=run_id
        )
        for run_id in (1, 2, 3, 4, 5, 9)
        for guid in IDS
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]


def _random_listing(rng: Random) -> dict:
    columns = _sample_fields(
        rng,
        date_scraped=["2023-09-30", "2023-12-01", "2024-01-01", "2024-03-31"],
        ad_title=["Alva One Coupe", "Zed Cabrio", *TEXTS],
        bodystyle=["Coupe", "Convertible", "", None],
        make_orig=MAKES + ["Alva"] * 15,
        model_orig=MODELS + ["One"] * 15,
        production_year=DATES + DATES[:2] * 6,
        price=NUMBERS + ["300", "400", "401", "500"] * 3,
        mileage=NUMBERS,
        kw=NUMBERS[:3],
        seats=NUMBERS,
        weight=NUMBERS,
        color_exterior=["Red", "red ", None],
        location_country_code=["DE", "DE", "NL", "de", None],
        location_zip=["123", "123456", "12 A", "", None],
        vehicle_hadaccident=["True", "False", "true", None],
        options=OPTIONS,
        description=TEXTS + ["long " * 3000],
        ad_img=["stock.jpg"] * 150 + [None, ""] * 150 + [f"{n}.jpg" for n in range(60)],
        source_id=[None, ""] * 6 + ["1", "23", "3"],
        seller_id=[str(n) for n in range(1, 40)] + ["", None],
        seller_phone=[None, ""] * 200 + [f"+999{n}" for n in range(50)],
        seller_link=[None] * 400 + [f"+999{n}" for n in range(50)],
        seller_companyname=["Cars", "cars", "", None],
        seller_type=["Dealer", "Private", None, None],
        seller_isdealer=["True", "False", None, None, None, None],
        source_makeid=NUMBERS[:7],
        source_modelid=NUMBERS,
    )
    return build.listing(rng.choice(IDS[:35] + EDGE_CASE_IDS), **columns)


def _random_staged_record(rng: Random, row_id: int) -> dict:
    return {"row_id": row_id} | _sample_fields(
        rng,
        batch_id=[1, 2, 3],
        scraped_at=[at(-86_400 * 9), at(-86_401), at(-86_400), at(-1), at(0)],
        record_id=IDS[20:] + EDGE_CASE_IDS + ["ad50"] * 20,
        make_orig=MAKES,
        model_orig=MODELS,
        ad_title=TEXTS,
        price=[100, 100, 400, 0, None],
        mileage=[100, 0, None],
        kw=[110.0, 1.5, float("nan"), None],
        production_year=DATES + ["2025-01-01", "199"],
        vehicle_hadaccident=[True, False, None],
    )


def _random_file_rows(rng: Random, texts: list[str]) -> list[dict]:
    return [
        {
            "file_id": n,
            "written_at": at(rng.randint(0, 9)),
            "file_name": "out.csv",
            "csv_text": text,
        }
        for n, text in enumerate([*texts, texts[0], "", "\r\n\n"])
    ]


def _random_staged_csv(rng: Random) -> str:
    header = rng.choice(
        [
            list(RECORD_COLUMNS),
            list(reversed(RECORD_COLUMNS)),
            ["description", "record_id", "notes", "notes", "price"],
            ["record_id"],
            ["Record_Id", "price"],
        ]
    )
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerows([[]] * rng.randint(0, 1) + [header])
    for _ in range(rng.randint(0, 9)):
        ids = IDS[30:45] + EDGE_CASE_IDS
        fields = [rng.choice(ids if name == "record_id" else TEXTS) for name in header]
        writer.writerow(rng.choice([fields] * 7 + [fields[:-1], [*fields, ""], []]))
    return buffer.getvalue() + rng.choice(
        ["", "", "," * (len(header) - 1) + '"cut ""off\n', 'a"b', '"a"b"']
    )


def _random_overflow_csv(rng: Random) -> str:
    header = "make,model,year,body_type,gear"
    lines = [
        header,
        "",
        "alva,074,1990,coupe,A",
        '"alva",74,0990,van,"M"',
        '"a,b",c d,1990,van,S',
    ]
    lines += [
        "alva,one,nan,van,M",
        "alva,,1990,van,M",
        "alva,one,1990",
        "alva,one,1990,van,M,",
    ]
    return rng.choice(["\n", "\r\n"]).join([header, *rng.choices(lines, k=8)])


def _random_offer(rng: Random, offer_id: int) -> dict:
    columns = _sample_fields(
        rng,
        record_id=[f"ad{offer_id}"] * 9 + [rng.choice(IDS)],
        seller_id=[7, None, rng.randrange(100), rng.randrange(100)],
        price=[30_000, 30_000, 30_000, rng.randrange(15_000, 450_000)],
        mileage=[
            0,
            50_000,
            50_000,
            None,
            rng.randrange(40) * 1000,
            rng.randrange(10**6),
        ],
        kw=[50, 100, 200, 0, None],
        listed_at=[at(86_400 * days) for days in (-300, -200, -31, -28, -1, 0, 27, 28)],
    )
    if rng.random() < 0.6:
        columns |= _sample_fields(
            rng,
            make=MAKES,
            model=MODELS + ["Ones", "ne", "X" * 3000],
            first_reg_year=[1930, 1940, 1990, 1990, 1991, 2030, None],
            body_type=["coupe", "coupe", "van", "hearse", None],
            gear=["A", "M", "X", None],
            damaged=[False, False, None, True],
            price=[columns["price"]] * 8
            + [None, -1, 0, 49_999, 50_000, 400_000, 10**15],
        )
    if offer_id < 3:
        columns |= {"model": "Seen in one month only", "listed_at": at(-86_400 * 120)}
    return build.offer(offer_id, **columns)
