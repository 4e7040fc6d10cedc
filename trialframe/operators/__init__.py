"""Generic DataFrame operators, independent of any study, domain or file location."""

# Column holding each record's position in the input. The "first" record has the lowest value.
INPUT_ORDER_COLUMN = "rec_no"
