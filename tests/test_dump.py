"""The dump reader on small made-up dump text with the awkward literals a real dump holds."""

import decimal

import pytest

from starmart.sources.dump import DumpFormatError, read_dump

# Made-up dump text for the test: names, addresses and amounts are invented.
HEADER_C = "insert  into `customers`(`customerNumber`,`customerName`,`contactLastName`,`contactFirstName`,`phone`,`addressLine1`,`addressLine2`,`city`,`state`,`postalCode`,`country`,`salesRepEmployeeNumber`,`creditLimit`) values "
HEADER_P = "insert into   `payments`(`customerNumber`,`checkNumber`,`paymentDate`,`amount`) values"
LINES = [
    "/* made-up export, block 0 */",
    "SET NAMES utf8;",
    "",
    HEADER_C,
    r"(1,'O\'Brien; (Ltd), co','Smith','Ann','1','a\r\nb',NULL,'C:\\new\\path','NULL',NULL,'Côte d\'Ivoire',17,'12.50'),",
    r"(2,'Say \"hi\"','X','Y','2','line','x\0y','Oslo',NULL,'0150','Norway  ',NULL,'0.00');",
    "",
    HEADER_P,
    "(1,'AB123456789','2004-05-18','23479.05'),",
    "(2,'ab123456789','2004-07-08','-10.00');",
]


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no bigint, line string")


def test_customers_unescaped_and_typed(spark):
    rows = {r["customerNumber"]: r for r in read_dump(_lines(spark, LINES), "customers").collect()}
    assert set(rows) == {1, 2}
    a, b = rows[1], rows[2]
    assert a["customerName"] == "O'Brien; (Ltd), co"
    assert a["addressLine1"] == "a\r\nb"
    assert a["city"] == "C:\\new\\path"  # an escaped backslash before n is not a newline
    assert a["state"] == "NULL" and a["addressLine2"] is None and a["postalCode"] is None
    assert a["country"] == "Côte d'Ivoire"
    assert a["salesRepEmployeeNumber"] == 17 and a["creditLimit"] == decimal.Decimal("12.50")
    assert b["customerName"] == 'Say "hi"' and b["addressLine2"] == "x\u0000y"
    assert b["country"] == "Norway  " and b["postalCode"] == "0150"
    assert b["salesRepEmployeeNumber"] is None


def test_payments_typed(spark):
    rows = sorted(read_dump(_lines(spark, LINES), "payments").collect())
    assert [(r["customerNumber"], r["checkNumber"], str(r["paymentDate"]), r["amount"]) for r in rows] == [
        (1, "AB123456789", "2004-05-18", decimal.Decimal("23479.05")),
        (2, "ab123456789", "2004-07-08", decimal.Decimal("-10.00")),
    ]


def test_unparsable_tuple_fails(spark):
    bad = LINES[:4] + ["(3,'unterminated,NULL);"]
    with pytest.raises(DumpFormatError):
        read_dump(_lines(spark, bad), "customers").collect()


def test_tuple_outside_statement_fails(spark):
    bad = ["(1,'AB123456789','2004-05-18','1.00');"] + LINES
    with pytest.raises(DumpFormatError):
        read_dump(_lines(spark, bad), "payments").collect()


def test_sample_dump_parses(spark, sf0001):
    from starmart.sources.raw import read_source

    lines = read_source(spark, sf0001, ("dump_lines",))["dump_lines"]
    customers = read_dump(lines, "customers")
    payments = read_dump(lines, "payments")
    assert customers.count() > 0
    orphan_payments = payments.join(customers, "customerNumber", "left_anti").count()
    assert orphan_payments == 0
