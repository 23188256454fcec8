"""Column-expression helpers shared by the operators: text parsing, money and keys."""
