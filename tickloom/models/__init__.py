"""Small MLlib models for evaluating the datasets before an agent is trained on them."""
