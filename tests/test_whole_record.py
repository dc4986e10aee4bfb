"""End-to-end test of a fully populated synthetic ad page against a handwritten expected record."""

from forecourt.plans import crawl_load, crawl_monitoring, extraction
from tests.support import builders as build
from tests.support.compare import assert_rows_equal, collect_rows

DOCUMENT = {
    "id": "ad-1",
    "images": ["https://img.example/1.jpg", "https://img.example/2.jpg"],
    "description": "Well<br>kept &amp; dry",
    "prices": {"public": {"priceRaw": 31500}},
    "location": {"countryCode": "DE", "zip": "01067", "city": "Altstadt"},
    "seller": {
        "id": 77,
        "isDealer": True,
        "type": "Dealer",
        "companyName": "Example Motors",
        "links": {"infoPage": "https://cars.example/dealers/77"},
        "phones": [{"callTo": "+4900001"}, {"callTo": "+4900002"}],
    },
    "vehicle": {
        "make": "Alva",
        "makeId": 11,
        "model": "One",
        "modelOrModelLineId": 12,
        "modelVersionInput": "2.0 Sport",
        "mileageInKmRaw": 84000,
        "rawPowerInKw": 111,
        "rawPowerInHp": 151,
        "firstRegistrationDateRaw": "1991-07-01",
        "bodyColor": "Red",
        "bodyColorOriginal": "Poppy",
        "upholsteryColor": "Black",
        "upholstery": "Cloth",
        "bodyType": "Coupe",
        "transmissionType": "Manual",
        "driveTrain": "Rear",
        "rawDisplacementInCCM": 1998,
        "cylinders": 6,
        "gears": 5,
        "numberOfSeats": 4,
        "numberOfDoors": 2,
        "weight": "1,240 kg",
        "equipment": {"extras": [{"id": "Roof rack"}]},
        "type": "Car",
        "hsnTsn": "0000/AAA",
        "originalMarket": "Austria",
        "hadAccident": False,
        "hasFullServiceHistory": True,
        "noOfPreviousOwners": 3,
    },
}
LABEL_VALUE_PAIRS = [
    ("Offer number", "A-9"),
    ("Type", "Used"),
    ("Country version", "Germany"),
]

RECORD = {
    "date_scraped": "2024-04-01",
    "source": "marketplace",
    "source_id": "A-9",
    "ad_url": "https://cars.example/offers/ad-1",
    "ad_title": "Ad ad-1",
    "ad_img": "https://img.example/1.jpg",
    "record_id": "ad-1",
    "model_orig_variant": None,
    "make_orig": "Alva",
    "model_orig": "One",
    "model_orig_details": "2.0 Sport",
    "price": "31500",
    "currency": "Euro",
    "mileage": "84000",
    "mileage_unit": "KM",
    "production_year": "1991-07-01",
    "chassis_no": None,
    "engine_no": None,
    "body_no": None,
    "condition": "Used",
    "color_exterior": "Red",
    "color_interior": "Black",
    "country": "Germany",
    "region": None,
    "location_country_code": "DE",
    "location_zip": "01067",
    "location_city": "Altstadt",
    "bodystyle": "Coupe",
    "engine": None,
    "transmission": "Manual",
    "drive_type": "Rear",
    "gears": "5",
    "driver_side": None,
    "auction_house": None,
    "auction_event": None,
    "kw": "111",
    "hp": "151",
    "cylinders_volume": "1998",
    "cylinders_number": "6",
    "seats": "4",
    "doors": "2",
    "bodycolororiginal": "Poppy",
    "upholstery": "Cloth",
    "weight": "1,240 kg",
    "options": '{"extras":[{"id":"Roof rack"}]}',
    "description": "Well kept & dry",
    "seller_id": "77",
    "seller_isdealer": "True",
    "seller_link": "https://cars.example/dealers/77",
    "seller_phone": "+4900001",
    "source_makeid": "11",
    "source_modelid": "12",
    "vehicle_type": "Car",
    "vehicle_hsntsn": "0000/AAA",
    "vehicle_originalmarket": "Austria",
    "vehicle_hadaccident": "False",
    "vehicle_hasfullservicehistory": "True",
    "vehicle_noofpreviousowners": "3",
    "seller_type": "Dealer",
    "seller_companyname": "Example Motors",
}


def test_daily_load_maps_page_fields_to_all_columns(spark, folder):
    search_url = build.make_search_url("alva", "one")
    search_html = build.search_page(1, [build.card("ad-1")])
    detail_html = build.detail_page(
        DOCUMENT, build.section("basic-details", LABEL_VALUE_PAIRS)
    )
    data = folder(
        taxonomy=build.sheet(("Alva", "One", "All")),
        search_pages=build.fetch_log(
            build.fetch(search_url, search_html),
            build.fetch(f"{search_url}&page=1", search_html),
        ),
        detail_pages=build.fetch_log(build.fetch(RECORD["ad_url"], detail_html)),
    )
    (record,) = collect_rows(crawl_load.daily_listing_load(spark, data))
    assert list(record.items()) == list(RECORD.items())


def test_page_job_output_is_independent_of_input_splits(spark, awkward, folder):
    split_data = folder(
        taxonomy=awkward.rows("taxonomy"), listings=awkward.rows("listings")
    )
    for table in ("search_pages", "detail_pages"):
        for n in range(9):
            split_data.deliver(table, awkward.rows(table)[n::9])
    jobs = (
        crawl_load.daily_listing_load,
        extraction.merged_records,
        crawl_monitoring.page_walk,
    )
    for job in jobs:
        assert_rows_equal(job(spark, split_data), collect_rows(job(spark, awkward)))
