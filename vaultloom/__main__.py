from vaultloom.cli import main

main()
