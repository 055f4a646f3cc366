"""Sample datasets (weather readings, wines and flowers) and the models trained on them."""
