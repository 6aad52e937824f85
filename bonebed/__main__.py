from bonebed.cli import main

main()
