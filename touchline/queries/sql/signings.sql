SELECT *, (transfer_year - 1) || '_' || transfer_year AS season FROM transfers
