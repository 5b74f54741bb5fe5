"""City, state and postal code read from run-together addresses."""

from __future__ import annotations

from ratingscope.plans import geography


def test_cities_are_recognised_from_clean_reads_of_the_same_city(spark):
    # Made-up addresses in the run-together form the business table uses.
    rows = [
        ("b1", "12 Oak StPalo Alto, CA 94301", "List()"),
        ("b2", "3 Elm CtSte 4Palo Alto, CA 94302", "List()"),
        ("b3", "77 Birch Rd.Palo Alto, CA 94303", "List()"),
        # No case change before the city: only the dictionary can tell it.
        ("b4", "7 Elm Ave NPalo Alto, CA 94304", "List()"),
        # Written all in capitals, with a no-break space and doubled spaces.
        ("b5", "8 PINE ST  PALO\u00a0ALTO, CA 94305", "List()"),
        # A longer name ending in a known one, never read cleanly itself.
        ("b6", "9 MAIN ST EAST PALO ALTO, CA 94306", "List()"),
        # The same city name in another state is a different place.
        ("b7", "5 ELM ST PALO ALTO, TX 75001", "List()"),
        # No ", ST code" tail, and no address at all.
        ("b8", "Somewhere with no tail", "List()"),
        ("b9", None, "List()"),
        # Repeated rows of one business give it one city.
        ("b1", "12 Oak StPalo Alto, CA 94301", "List()"),
    ]
    business = spark.createDataFrame(rows, "business_id string, full_address string, "
                                           "categories string")
    got = {(r.business_id, r.city, r.state)
           for r in geography.business_cities(business).collect()}
    assert got == {
        ("b1", "Palo Alto", "CA"), ("b2", "Palo Alto", "CA"), ("b3", "Palo Alto", "CA"),
        ("b4", "Palo Alto", "CA"), ("b5", "Palo Alto", "CA"), ("b6", "Palo Alto", "CA"),
        ("b7", None, "TX"),
    }


def test_every_business_with_a_state_counts_in_some_city_row(spark):
    # Made-up addresses: one clean read is enough, however long the name, and a
    # business without a recognised city stays in its state's row without one.
    long_name = "Saint Somewhere By The Very Long River In The Hills"
    rows = [
        ("b1", "12 Oak StMenlo Park, CA 94025", "List()"),
        ("b2", "8 PINE ST MENLO PARK, CA 94025", "List()"),
        ("b3", f"3 Elm Ct{long_name}, CA 94025", "List()"),
        ("b4", "9 NOWHERE, CA 94025", "List()"),
    ]
    business = spark.createDataFrame(rows, "business_id string, full_address string, "
                                           "categories string")
    got = {r.business_id: r.city for r in geography.business_cities(business).collect()}
    assert got == {"b1": "Menlo Park", "b2": "Menlo Park", "b3": long_name, "b4": None}
    review = spark.createDataFrame([("r1", "u1", "b4", 4.0), ("r2", "u2", "b1", 2.0)],
                                   "review_id string, user_id string, business_id string, "
                                   "stars double")
    cities = geography.businesses_by_city(review, business).collect()
    assert sum(r.business_count for r in cities) == 4 and sum(r.review_count for r in cities) == 2


def test_city_counts_add_up_to_those_by_state(spark, sf001):
    from ratingscope import warehouse

    totals = [
        tuple(query(spark, sf001).groupBy().sum("business_count", "review_count").first())
        for query in (warehouse.businesses_by_city, warehouse.rating_by_state)
    ]
    assert totals[0] == totals[1]


def test_one_business_listing_part_of_a_name_changes_no_other(spark):
    from ratingscope.plans.categories import category_counts

    # Made-up categories: one business lists "Wine" alone.
    rows = [(f"b{i}", "a", "List(Wine, Beer & Cider)") for i in range(20)] + [("c", "a", "List(Wine)")]
    business = spark.createDataFrame(rows, "business_id string, full_address string, "
                                           "categories string")
    got = {r.category: r.business_count for r in category_counts(business).collect()}
    assert got == {"Wine, Beer & Cider": 20, "Wine": 1}


def test_listed_cities_win_over_text_run_into_them(spark):
    # Made-up addresses and places.
    rows = [
        ("b1", "12 Oak StCentreaustin, tx 78722", "List()"),  # the neighbourhood runs into the city
        ("b2", "3 Elm CtSte 4BAustin, TX 78722", "List()"),
        ("b3", "9 Elm CtPalo Alto, CA 94301", "List()"),  # "Alto" is a place as well
        ("b4", "9 Elm CtGreat View, CA 94301", "List()"),  # not listed, though "View" is
        ("b5", "9 ELM CT GREAT VIEW, CA 94301", "List()"),
        ("b6", "9 Elm CtAmherst, MA 01005", "List()"),  # no place of the state is listed
        ("b7", "9 Elm CtMarl on the Water, TX 78722", "List()"),
    ]
    business = spark.createDataFrame(rows, "business_id string, full_address string, "
                                           "categories string")
    cities = spark.createDataFrame(
        [("Austin", "TX"), ("Austin", "TX"), ("Alto", "CA"), ("Palo Alto", "CA"), ("View", "CA"),
         ("Marl on the Water", "TX"), ("Amherst", "CA"), (None, "TX"), ("Nowhere", None)],
        "name string, state string")
    got = {r.business_id: r.city for r in geography.business_cities(business, cities).collect()}
    assert got == {"b1": "Austin", "b2": "Austin", "b3": "Palo Alto", "b4": "Great View",
                   "b5": "Great View", "b6": "Amherst", "b7": "Marl on the Water"}


def test_no_city_starts_with_a_neighbourhood(spark, sf01):
    from ratingscope import warehouse

    listed = {r.name for r in spark.read.parquet(f"{sf01}/city.parquet").collect()}
    found = {r.city for r in warehouse.businesses_by_city(spark, sf01).collect()} - {None}
    assert not [city for city in found - listed
                if any(city.lower().endswith(name.lower()) for name in listed)]


def test_listed_names_with_commas_stay_whole(spark):
    from ratingscope.plans.categories import business_categories

    # Made-up categories; each name with a comma is held by one business.
    rows = [("b1", "a", "List(Bars, Wine, Beer & Cider, Cafes)"), ("b2", "a", "List(Wine, Cafes)"),
            ("b3", "a", "List(Cards, Gifts, Toys)"), ("b4", "a", "List()"), ("b5", "a", None),
            ("b6", "a", "List(Karaoke)")]
    # "Paint, Tools" is not listed but always together; "Bars, Cafes" are two listed names.
    rows += [(f"c{i}", "a", "List(Paint, Tools)") for i in range(9)]
    rows += [(f"d{i}", "a", "List(Pubs, Halls)") for i in range(9)]
    business = spark.createDataFrame(rows, "business_id string, full_address string, "
                                           "categories string")
    names = spark.createDataFrame(
        [(n,) for n in ("Wine, Beer & Cider", "Wine", "Beer & Cider", "Bars", "Cafes", "Cards, Gifts",
                        "Gifts, Toys", "Pubs", "Halls", None)], "name string")
    got = {}
    for r in business_categories(business, names).collect():
        got.setdefault(r.business_id, set()).add(r.category)
    assert got.pop("b1") == {"Bars", "Wine, Beer & Cider", "Cafes"}
    assert got.pop("b2") == {"Wine", "Cafes"}
    assert got.pop("b3") == {"Cards, Gifts", "Toys"}
    assert got.pop("b6") == {"Karaoke"}
    assert all(v == ({"Paint, Tools"} if k[0] == "c" else {"Pubs", "Halls"}) for k, v in got.items())
