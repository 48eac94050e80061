"""DataFrame building blocks shared by the operators, each designed to handle key skew."""
