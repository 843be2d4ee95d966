"""A small hand-made marketplace extract that exercises every cleaning rule.

The ids, dates and amounts are made up for the tests.
"""

ORDERS = """order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date
o01,c01,delivered,2018-04-19 23:59:00,2018-04-20 00:01:00
o02,c02,canceled,2018-04-20 08:00:00,
o02,c02,delivered,2018-04-20 08:00:00,2018-04-30 09:00:00
o03,c03,delivered,2017-01-10 10:00:00,2017-01-14 10:00:00
o03,c03,delivered,2017-01-10 10:00:00,2017-01-14 10:00:00
o04,c04,delivered,2017-10-17 10:00:00,
o05,c05,Delivered,2018-01-01 10:00:00,2018-01-03 10:00:00
o06,c06,delivered,2018-01-01 10:00:00,2018-01-03 10:00:00
o07,c07,delivered,2018-01-01 10:00:00,2018-01-03 10:00:00
o08,c08,delivered,2018-10-07 10:00:00,2018-10-09 10:00:00
o09,c09,delivered,2018-01-05 10:00:00,2018-01-04 10:00:00
o10,c10,delivered,2018-10-20 10:00:00,not-a-date
"""

CUSTOMERS = """customer_id,customer_unique_id,customer_state
c01,u1,SP
c02,u2,RJ
c03,u3,MG
c04,u3,SP
c05,u4,SP
c06,u5,SP
c07,u6,SP
c10,u7,BA
"""

PAYMENTS = """order_id,payment_value
o01,25.25
o01,25.25
o02,80.00
o02,
o03,100.00
o04,50.00
o05,10.00
o07,
o08,30.00
o09,10.00
o10,0.00
"""

REVIEWS = """order_id,review_score,review_creation_date
o01,5,2018-04-21 00:00:00
o01,2,2018-04-21 00:00:00
o02,,2018-05-01 00:00:00
o02,4,2018-05-01 00:00:00
o03,5,2017-01-15 00:00:00
o08,1,2018-10-10 00:00:00
"""

SCHEMAS = {
    "orders": "order_id string, customer_id string, order_status string, "
              "order_purchase_timestamp string, order_delivered_customer_date string",
    "customers": "customer_id string, customer_unique_id string, customer_state string",
    "payments": "order_id string, payment_value double",
    "reviews": "order_id string, review_score int, review_creation_date string",
}

# Expected features at snapshot 2018-10-17, as
# (person, recency_days, frequency, monetary_total, avg_order_value,
#  avg_review_score, avg_delivery_days, is_churned).
EXPECTED_FEATURES = [
    ("u1", 181, 1, 50.5, 50.5, 2.0, 1.0, 1),
    ("u2", 180, 1, 80.0, 80.0, 4.0, 10.0, 0),
    ("u3", 365, 2, 150.0, 75.0, 5.0, 4.0, 0),
    ("u7", -3, 1, 0.0, 0.0, None, None, 0),
    (None, 10, 2, 40.0, 20.0, 1.0, 0.5, 0),
]


def frames(spark):
    """The four inputs as DataFrames, parsed from the CSV texts above."""
    import csv
    import io

    out = {}
    for name, text in (("orders", ORDERS), ("customers", CUSTOMERS),
                       ("payments", PAYMENTS), ("reviews", REVIEWS)):
        reader = csv.reader(io.StringIO(text))
        header = next(reader)
        rows = []
        types = dict(f.split(" ") for f in SCHEMAS[name].split(", "))
        for rec in reader:
            row = []
            for col, val in zip(header, rec):
                if val == "":
                    row.append(None)
                elif types[col] == "double":
                    row.append(float(val))
                elif types[col] == "int":
                    row.append(int(val))
                else:
                    row.append(val)
            rows.append(tuple(row))
        out[name] = spark.createDataFrame(rows, SCHEMAS[name])
    return out
