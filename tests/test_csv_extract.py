import os
import tempfile

from starling.plans.cleaning import clean_subscribers
from starling.plans.star import build_star
from starling.sources.csv import read_csv_extract

# Made-up subscriber lines for this test; spaces, quotes and junk are deliberate.
EDGE_CSV = '''customerID,tenure,MonthlyCharges,TotalCharges,Churn,Contract,PaperlessBilling,PaymentMethod,InternetService,gender,SeniorCitizen,Partner,Dependents,PhoneService,MultipleLines,OnlineSecurity,OnlineBackup,DeviceProtection,TechSupport,StreamingTV,StreamingMovies
A1,2,30.0,61.5,Yes,Two year,No,Mailed check,DSL,Female,0,Yes,No,Yes,No,Yes,No,No,No,No,No
A2,0,50.0, ,No,Month-to-month,Yes,Electronic check,Fiber optic,Male,1,No,No,Yes,Yes,No,No,No,No,Yes,Yes
A3,0,20.0,99.0, YES ,Two year,No,Mailed check,DSL,Male,0,No,No,Yes,No,Yes,No,No,No,No,No
A4,4,25.5,,yes,Two year,Yes,"Card, ""auto""",DSL,NA,0,No,Yes,Yes,No,Yes,No,No,No,No,No
A5,3,10.0,12d,1,Month-to-month,Yes,Mailed check,Fiber optic,Female,,No,No,Yes,Yes,No,No,No,No,Yes,Yes
A6,,40.0,nan,,One year,No,mailed check,DSL,Male,0,Yes,Yes,No,No phone service,No,No,No,No,No,No
A7,5,,abc,True,One year,No,Electronic check,DSL,Female,1,No,No,Yes,No,Yes,No,No,No,No,No
A8,6,15.0, 1e2 ,No,Two year,No,Mailed check,DSL,Male,0,No,No,Yes,No,Yes,No,No,No,No,No
'''

EXPECTED_FACT = [
    ("A1", 1, 1, 1, 1, 2, 30.0, 61.5, 1),
    ("A2", 2, 2, 2, 2, 0, 50.0, 0.0, 0),
    ("A3", 1, 1, 1, 1, 0, 20.0, 0.0, 1),
    ("A4", 3, 3, 1, 1, 4, 25.5, 102.0, 1),
    ("A5", 2, 1, 2, 2, 3, 10.0, 30.0, 0),
    ("A6", 4, 4, 1, 3, None, 40.0, None, 0),
    ("A7", 4, 2, 1, 1, 5, None, None, 0),
    ("A8", 1, 1, 1, 1, 6, 15.0, 100.0, 0),
]


def test_edge_file_gives_the_hand_derived_fact(spark):
    folder = tempfile.mkdtemp(prefix="edge-")
    with open(os.path.join(folder, "edge.csv"), "w") as f:
        f.write(EDGE_CSV)
    raw = read_csv_extract(spark, folder)
    lines = sorted((r["customerID"], r["src_line"]) for r in raw.collect())
    assert lines == [(f"A{i}", i + 1) for i in range(1, 9)]
    star = build_star(clean_subscribers(raw))
    got = sorted(tuple(r) for r in star.fact.collect())
    assert got == EXPECTED_FACT
    customers = {r["customer_id"]: r["gender"] for r in star.dim_customer.collect()}
    assert customers["A4"] is None
    methods = {r["payment_method"]: r["payment_method_sk"] for r in star.dimensions["dim_payment_method"].collect()}
    assert methods == {"Mailed check": 1, "Electronic check": 2, 'Card, "auto"': 3, "mailed check": 4}


def test_missing_column_fails_before_reading(spark):
    folder = tempfile.mkdtemp(prefix="edge-")
    header, *rows = EDGE_CSV.splitlines()
    cut = [",".join(line.split(",")[:20]) for line in [header] + rows[:1]]
    with open(os.path.join(folder, "short.csv"), "w") as f:
        f.write("\n".join(cut) + "\n")
    try:
        read_csv_extract(spark, folder)
    except ValueError as e:
        assert "StreamingMovies" in str(e)
    else:
        raise AssertionError("a missing column was accepted")
