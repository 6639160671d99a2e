"""Business reports on the marts' star schema: sales, clients, finance, inventory and support."""
