"""Small test inputs whose expected results were computed by hand."""

# A 2x2 cluster with duplicate points in one corner, plus the other corners and each edge midpoint.
POINTS = [
    *((1, 1), (1, 1), (1, 21), (1, 21), (21, 1), (21, 21)),
    *((1, 9999), (9999, 9999), (9999, 1)),
    *((1, 5000), (9999, 5000), (5000, 1), (5000, 9999)),
]
POINT_LINES = [f"({x},{y})" for x, y in POINTS]

# Synthetic transactions on both sides of each threshold. Exactly one third of customer 3's
# transactions are high-value.
TRANSACTION_LINES = [
    "1,1,1000.0,2,a",
    "2,1,200,2,b",
    "3,1,99.5,2,c",
    "4,2,600,1,d",
    "5,2,199.5,1,e",
    "6,3,600.5,3,f",
    "7,3,300,3,g",
    "8,3,250,3,h",
    "9,4,50,1, i ,extra",
]

TEXT_LINES = ["a b a", "a  b ", "", "  ", " A,b", "a\tb"]
