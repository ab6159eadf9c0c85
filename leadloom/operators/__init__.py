"""Generic DataFrame operators, independent of sales and intake logic and designed to handle heavy key skew."""
